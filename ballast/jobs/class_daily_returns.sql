-- Equal-weight daily return per asset class up to 2026-06-30.
WITH
dr AS (
  SELECT as_of_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return
  FROM daily_returns
),
uv AS (
  SELECT CAST(asset_class AS VARCHAR) AS asset_class, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(frequency AS VARCHAR) AS frequency, max_lag_days
  FROM universe
),
lst AS (SELECT DISTINCT asset_class, benchmark_id FROM uv WHERE benchmark_id IS NOT NULL),
ser AS (SELECT benchmark_id, as_of_date, AVG(daily_return) AS ret FROM dr WHERE as_of_date <= DATE '2026-06-30' GROUP BY 1, 2),
cdr AS (
  SELECT l.asset_class, s.as_of_date, AVG(s.ret) AS class_return, COUNT(*) AS benchmarks
  FROM ser s JOIN lst l ON l.benchmark_id = s.benchmark_id
  WHERE s.ret IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM cdr

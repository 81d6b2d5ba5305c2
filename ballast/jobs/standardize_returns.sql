-- Universe returns in the standard shape with a column named return.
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
lst AS (SELECT DISTINCT asset_class, benchmark_id FROM uv WHERE benchmark_id IS NOT NULL)
SELECT l.asset_class, d.as_of_date, d.benchmark_id, d.daily_return AS "return"
FROM dr d JOIN lst l ON l.benchmark_id = d.benchmark_id WHERE d.as_of_date <= DATE '2026-06-30'

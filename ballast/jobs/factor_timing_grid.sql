-- Latest factor-timing signal per asset class and horizon.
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
),
tw AS (
  SELECT asset_class, as_of_date,
         CASE WHEN COUNT(*) OVER w21 >= 21 THEN product(1 + class_return) OVER w21 - 1 END AS t21, CASE WHEN COUNT(*) OVER w63 >= 63 THEN product(1 + class_return) OVER w63 - 1 END AS t63, CASE WHEN COUNT(*) OVER w252 >= 252 THEN product(1 + class_return) OVER w252 - 1 END AS t252
  FROM cdr WINDOW w21 AS (PARTITION BY asset_class ORDER BY as_of_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW), w63 AS (PARTITION BY asset_class ORDER BY as_of_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW), w252 AS (PARTITION BY asset_class ORDER BY as_of_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
),
sig AS (
  SELECT asset_class, as_of_date, 21 AS horizon, t21 AS trailing_return, CAST(sign(t21) AS INTEGER) AS signal FROM tw UNION ALL SELECT asset_class, as_of_date, 63 AS horizon, t63 AS trailing_return, CAST(sign(t63) AS INTEGER) AS signal FROM tw UNION ALL SELECT asset_class, as_of_date, 252 AS horizon, t252 AS trailing_return, CAST(sign(t252) AS INTEGER) AS signal FROM tw
)
SELECT asset_class, horizon, as_of_date, trailing_return, signal
FROM sig WHERE as_of_date = (SELECT MAX(as_of_date) FROM sig x WHERE x.asset_class = sig.asset_class)

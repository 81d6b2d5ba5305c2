-- Days since each listed benchmark's last monitoring row, and staleness.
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
lastd AS (SELECT benchmark_id, MAX(as_of_date) AS last_date FROM dr WHERE as_of_date <= DATE '2026-06-30' GROUP BY 1),
l AS (SELECT asset_class, benchmark_id, MIN(max_lag_days) AS max_lag_days FROM uv WHERE benchmark_id IS NOT NULL GROUP BY 1, 2)
SELECT l.asset_class, l.benchmark_id, CAST(l.max_lag_days AS INTEGER) AS max_lag_days, d.last_date,
       CAST(DATE '2026-06-30' - d.last_date AS INTEGER) AS lag_days,
       (d.last_date IS NULL OR DATE '2026-06-30' - d.last_date > l.max_lag_days) AS stale
FROM l LEFT JOIN lastd d ON d.benchmark_id = l.benchmark_id

-- Newest trade date, rows loaded and last load per benchmark.
WITH
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
)
SELECT benchmark_id, MAX(trade_date) AS latest_date, COUNT(*) AS rows_loaded, MAX(load_timestamp) AS last_load
FROM fx GROUP BY benchmark_id

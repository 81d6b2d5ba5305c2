-- Newest trade date and row count per benchmark.
WITH
br AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_local) THEN NULL ELSE total_return_local END AS total_return_local,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM benchmark_returns
)
SELECT benchmark_id, MAX(trade_date) AS latest_date, COUNT(*) AS rows_loaded
FROM br GROUP BY benchmark_id ORDER BY latest_date DESC

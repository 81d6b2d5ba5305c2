-- Twelve months of raw returns up to 2026-06-30 with the local return times the FX rate.
WITH
br AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_local) THEN NULL ELSE total_return_local END AS total_return_local,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM benchmark_returns
)
SELECT br.trade_date, br.benchmark_id, m.benchmark_name, br.total_return_local, br.fx_rate_to_usd,
       br.total_return_local * COALESCE(br.fx_rate_to_usd, 1e0) AS total_return_usd
FROM br JOIN benchmark_master m ON m.benchmark_id = br.benchmark_id
WHERE br.trade_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AND DATE '2026-06-30'

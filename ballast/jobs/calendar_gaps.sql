-- Consecutive distinct trade dates of a benchmark more than four days apart.
WITH
br AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_local) THEN NULL ELSE total_return_local END AS total_return_local,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM benchmark_returns
),
l AS (
  SELECT benchmark_id, LAG(trade_date) OVER (PARTITION BY benchmark_id ORDER BY trade_date) AS gap_start,
         trade_date AS gap_end
  FROM (SELECT DISTINCT benchmark_id, trade_date FROM br)
)
SELECT benchmark_id, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM l WHERE gap_end - gap_start > 4

-- One USD return row per benchmark and trade date, the latest load winning.
WITH
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
)
SELECT trade_date, benchmark_id, total_return_usd, fx_rate_to_usd, load_timestamp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY benchmark_id, trade_date
         ORDER BY load_timestamp DESC, total_return_usd DESC NULLS LAST, fx_rate_to_usd DESC NULLS LAST) AS rn
  FROM fx) WHERE rn = 1

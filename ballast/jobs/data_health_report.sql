-- Per benchmark: freshness and lag, extreme USD returns, missing weights.
WITH
br AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_local) THEN NULL ELSE total_return_local END AS total_return_local,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM benchmark_returns
),
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
),
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
ids AS (
  SELECT benchmark_id FROM br UNION SELECT benchmark_id FROM fx UNION SELECT benchmark_id FROM bc
),
fr AS (SELECT benchmark_id, MAX(trade_date) AS latest_date, COUNT(*) AS rows_loaded FROM br GROUP BY 1),
x AS (SELECT benchmark_id, COUNT(*) AS n FROM fx WHERE abs(total_return_usd) > 3e-1 GROUP BY 1),
mw AS (SELECT benchmark_id, COUNT(*) AS n FROM bc WHERE weight IS NULL OR weight <= 0 GROUP BY 1)
SELECT ids.benchmark_id, fr.latest_date, CAST(COALESCE(fr.rows_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(DATE '2026-06-30' - fr.latest_date AS INTEGER) AS lag_days,
       CAST(COALESCE(x.n, 0) AS BIGINT) AS extreme_returns, CAST(COALESCE(mw.n, 0) AS BIGINT) AS missing_weights
FROM ids LEFT JOIN fr ON fr.benchmark_id = ids.benchmark_id
LEFT JOIN x ON x.benchmark_id = ids.benchmark_id
LEFT JOIN mw ON mw.benchmark_id = ids.benchmark_id

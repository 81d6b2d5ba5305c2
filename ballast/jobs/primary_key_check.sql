-- Declared-key values that repeat or contain nulls, per keyed table.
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
cf AS (
  SELECT CAST(ticker AS VARCHAR) AS ticker, period_end_date, CASE WHEN isnan(pe_ratio) THEN NULL ELSE pe_ratio END AS pe_ratio, CASE WHEN isnan(pb_ratio) THEN NULL ELSE pb_ratio END AS pb_ratio,
         CASE WHEN isnan(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield, CASE WHEN isnan(revenue_growth) THEN NULL ELSE revenue_growth END AS revenue_growth, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(source AS VARCHAR) AS source
  FROM constituent_fundamentals
),
ps AS (
  SELECT trade_date, CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM prices_snapshots
),
bm AS (SELECT CAST(benchmark_id AS VARCHAR) AS benchmark_id FROM benchmark_master)
SELECT 'benchmark_master' AS table_name, [CAST(benchmark_id AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (benchmark_id IS NULL) AS has_null
FROM bm GROUP BY benchmark_id HAVING COUNT(*) > 1 OR (benchmark_id IS NULL)
UNION ALL
SELECT 'benchmark_returns' AS table_name, [CAST(benchmark_id AS VARCHAR), CAST(trade_date AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (benchmark_id IS NULL OR trade_date IS NULL) AS has_null
FROM br GROUP BY benchmark_id, trade_date HAVING COUNT(*) > 1 OR (benchmark_id IS NULL OR trade_date IS NULL)
UNION ALL
SELECT 'benchmark_returns_fx' AS table_name, [CAST(benchmark_id AS VARCHAR), CAST(trade_date AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (benchmark_id IS NULL OR trade_date IS NULL) AS has_null
FROM fx GROUP BY benchmark_id, trade_date HAVING COUNT(*) > 1 OR (benchmark_id IS NULL OR trade_date IS NULL)
UNION ALL
SELECT 'benchmark_constituents' AS table_name, [CAST(benchmark_id AS VARCHAR), CAST(ticker AS VARCHAR), CAST(as_of_date AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (benchmark_id IS NULL OR ticker IS NULL OR as_of_date IS NULL) AS has_null
FROM bc GROUP BY benchmark_id, ticker, as_of_date HAVING COUNT(*) > 1 OR (benchmark_id IS NULL OR ticker IS NULL OR as_of_date IS NULL)
UNION ALL
SELECT 'constituent_fundamentals' AS table_name, [CAST(ticker AS VARCHAR), CAST(period_end_date AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (ticker IS NULL OR period_end_date IS NULL) AS has_null
FROM cf GROUP BY ticker, period_end_date HAVING COUNT(*) > 1 OR (ticker IS NULL OR period_end_date IS NULL)
UNION ALL
SELECT 'prices_snapshots' AS table_name, [CAST(ticker AS VARCHAR), CAST(trade_date AS VARCHAR)] AS key_values, CAST(COUNT(*) AS BIGINT) AS row_count,
       (ticker IS NULL OR trade_date IS NULL) AS has_null
FROM ps GROUP BY ticker, trade_date HAVING COUNT(*) > 1 OR (ticker IS NULL OR trade_date IS NULL)

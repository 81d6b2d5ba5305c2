-- Row counts of the seven warehouse analytics for 2026-06-30.
SELECT 'benchmark_freshness' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Newest trade date and row count per benchmark.
WITH
br AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_local) THEN NULL ELSE total_return_local END AS total_return_local,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM benchmark_returns
)
SELECT benchmark_id, MAX(trade_date) AS latest_date, COUNT(*) AS rows_loaded
FROM br GROUP BY benchmark_id ORDER BY latest_date DESC
) AS q0
UNION ALL
SELECT 'fx_normalized_returns' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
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
) AS q1
UNION ALL
SELECT 'monthly_drawdown' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Running sum of monthly returns and its distance below the running peak.
WITH
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
),
mr AS (
  SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, benchmark_id,
         CASE WHEN COUNT(total_return_usd) = 0 THEN NULL
              ELSE product(1 + total_return_usd) - 1 END AS monthly_return
  FROM fx GROUP BY 1, 2
),
cum AS (
  SELECT month, benchmark_id,
         SUM(monthly_return) OVER (PARTITION BY benchmark_id ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_return
  FROM mr
),
dd AS (
  SELECT month, benchmark_id, cum_return,
         cum_return - MAX(cum_return) OVER (PARTITION BY benchmark_id ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
  FROM cum
)
SELECT * FROM dd
) AS q2
UNION ALL
SELECT 'latest_constituents' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Members on the newest snapshot date of benchmarks in the master.
WITH
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
newest AS (
  SELECT bc.* FROM bc WHERE bc.as_of_date = (SELECT MAX(as_of_date) FROM bc)
),
lc AS (
  SELECT n.as_of_date, n.benchmark_id, m.benchmark_name, n.ticker, n.weight, n.sector, n.country
  FROM newest n JOIN benchmark_master m ON m.benchmark_id = n.benchmark_id
)
SELECT * FROM lc
) AS q3
UNION ALL
SELECT 'weighted_fundamentals' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Weighted ratios of each benchmark on the newest snapshot.
WITH
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
newest AS (
  SELECT bc.* FROM bc WHERE bc.as_of_date = (SELECT MAX(as_of_date) FROM bc)
),
lc AS (
  SELECT n.as_of_date, n.benchmark_id, m.benchmark_name, n.ticker, n.weight, n.sector, n.country
  FROM newest n JOIN benchmark_master m ON m.benchmark_id = n.benchmark_id
),
cf AS (
  SELECT CAST(ticker AS VARCHAR) AS ticker, period_end_date, CASE WHEN isnan(pe_ratio) THEN NULL ELSE pe_ratio END AS pe_ratio, CASE WHEN isnan(pb_ratio) THEN NULL ELSE pb_ratio END AS pb_ratio,
         CASE WHEN isnan(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield, CASE WHEN isnan(revenue_growth) THEN NULL ELSE revenue_growth END AS revenue_growth, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(source AS VARCHAR) AS source
  FROM constituent_fundamentals
),
lf AS (
  SELECT ticker, period_end_date, pe_ratio, pb_ratio, dividend_yield, revenue_growth, sector, country, source
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker
           ORDER BY period_end_date DESC, CASE WHEN source = 'restated' THEN 0 ELSE 1 END, source ASC,
                    pe_ratio DESC NULLS LAST, pb_ratio DESC NULLS LAST,
                    dividend_yield DESC NULLS LAST, revenue_growth DESC NULLS LAST) AS rn
    FROM cf) WHERE rn = 1
),
j AS (SELECT lc.benchmark_id, lc.benchmark_name, lc.weight, lf.* EXCLUDE (ticker) FROM lc JOIN lf ON lf.ticker = lc.ticker)
SELECT j.benchmark_id, j.benchmark_name, SUM(j.weight * j.pe_ratio) AS weighted_pe, SUM(j.weight * j.pb_ratio) AS weighted_pb,
       SUM(j.weight * j.dividend_yield) AS weighted_dividend_yield,
       SUM(j.weight * j.revenue_growth) AS weighted_revenue_growth
FROM j GROUP BY j.benchmark_id, j.benchmark_name
) AS q4
UNION ALL
SELECT 'attribution_fact' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Each USD return day since 2025-12-30 times the members valid that day, with latest fundamentals.
WITH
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
mx AS (SELECT ticker, MAX(period_end_date) AS pe FROM cf GROUP BY ticker),
f AS (SELECT cf.* FROM cf JOIN mx ON cf.ticker = mx.ticker AND cf.period_end_date = mx.pe)
SELECT r.trade_date, r.benchmark_id, m.benchmark_name, c.ticker, c.weight, r.total_return_usd,
       f.pe_ratio, f.revenue_growth, f.sector, f.country
FROM fx r JOIN benchmark_master m ON m.benchmark_id = r.benchmark_id
JOIN bc c ON c.benchmark_id = r.benchmark_id AND c.as_of_date <= r.trade_date
         AND (c.next_rebalance_date IS NULL OR r.trade_date <= c.next_rebalance_date)
LEFT JOIN f ON f.ticker = c.ticker
WHERE r.trade_date >= CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE)
) AS q5
UNION ALL
SELECT 'data_quality_checks' AS query_name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
-- Three issue counts: missing weights, extreme USD returns, stale fundamentals.
WITH
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
),
cf AS (
  SELECT CAST(ticker AS VARCHAR) AS ticker, period_end_date, CASE WHEN isnan(pe_ratio) THEN NULL ELSE pe_ratio END AS pe_ratio, CASE WHEN isnan(pb_ratio) THEN NULL ELSE pb_ratio END AS pb_ratio,
         CASE WHEN isnan(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield, CASE WHEN isnan(revenue_growth) THEN NULL ELSE revenue_growth END AS revenue_growth, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(source AS VARCHAR) AS source
  FROM constituent_fundamentals
)
SELECT 'missing_constituent_weights' AS check_name, CAST(COUNT(*) AS BIGINT) AS issue_count
FROM bc WHERE weight IS NULL OR weight <= 0
UNION ALL
SELECT 'extreme_returns', CAST(COUNT(*) AS BIGINT) FROM fx WHERE abs(total_return_usd) > 3e-1
UNION ALL
SELECT 'stale_fundamentals', CAST(COUNT(*) AS BIGINT) FROM cf WHERE period_end_date < CAST(DATE '2026-06-30' - INTERVAL 18 MONTH AS DATE)
) AS q6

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

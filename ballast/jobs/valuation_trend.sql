-- Weighted ratios per benchmark and snapshot date from the fundamentals known then.
WITH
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
f1 AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, period_end_date ORDER BY CASE WHEN source = 'restated' THEN 0 ELSE 1 END, source ASC,
                    pe_ratio DESC NULLS LAST, pb_ratio DESC NULLS LAST,
                    dividend_yield DESC NULLS LAST, revenue_growth DESC NULLS LAST) AS rn
    FROM cf) WHERE rn = 1
),
c AS (SELECT * FROM bc WHERE benchmark_id IN (SELECT benchmark_id FROM benchmark_master)),
j AS (
  SELECT c.benchmark_id, c.as_of_date, c.weight, f1.pe_ratio, f1.pb_ratio, f1.dividend_yield, f1.revenue_growth
  FROM c ASOF JOIN f1 ON c.ticker = f1.ticker AND c.as_of_date >= f1.period_end_date
)
SELECT j.benchmark_id, j.as_of_date, SUM(j.weight * j.pe_ratio) AS weighted_pe, SUM(j.weight * j.pb_ratio) AS weighted_pb,
       SUM(j.weight * j.dividend_yield) AS weighted_dividend_yield,
       SUM(j.weight * j.revenue_growth) AS weighted_revenue_growth
FROM j GROUP BY j.benchmark_id, j.as_of_date

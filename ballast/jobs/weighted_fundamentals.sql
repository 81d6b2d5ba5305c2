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

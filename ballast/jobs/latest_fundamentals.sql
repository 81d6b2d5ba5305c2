-- The newest fundamentals row of each exact ticker.
WITH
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
)
SELECT * FROM lf

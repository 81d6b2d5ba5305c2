-- Compounded six-month return to 2026-06-30 of each benchmark, split by sector and by country with logarithmic linking.
WITH
ps AS (
  SELECT trade_date, CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM prices_snapshots
),
clean AS (
  SELECT ticker, trade_date, adjusted_close FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, trade_date
           ORDER BY vendor_batch_id DESC, adjusted_close DESC NULLS LAST) AS rn
    FROM ps) WHERE rn = 1 AND adjusted_close > 0
),
tdr AS (
  SELECT ticker, trade_date, prev_date, adjusted_close, adjusted_close / prev_close - 1 AS daily_return
  FROM (
    SELECT ticker, trade_date, adjusted_close,
           LAG(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date,
           LAG(adjusted_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
    FROM clean)
  WHERE prev_date IS NOT NULL
),
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
r AS (SELECT * FROM tdr WHERE trade_date BETWEEN CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE) AND DATE '2026-06-30'),
m AS (
  SELECT c.benchmark_id, r.trade_date, c.sector, c.country, coalesce(c.weight * r.daily_return, 0) AS part
  FROM r JOIN bc c ON c.ticker = r.ticker AND c.as_of_date <= r.trade_date
           AND (c.next_rebalance_date IS NULL OR r.trade_date < c.next_rebalance_date)
),
days AS (SELECT benchmark_id, trade_date, SUM(part) AS day FROM m GROUP BY 1, 2),
totals AS (SELECT benchmark_id, PRODUCT(1 + day) - 1 AS total, MIN(day) AS worst FROM days GROUP BY 1),
named AS (
  SELECT benchmark_id, trade_date, 'sector' AS dimension, sector AS name, part FROM m
  UNION ALL
  SELECT benchmark_id, trade_date, 'country', country, part FROM m
)
SELECT n.benchmark_id, n.dimension, n.name,
       CASE WHEN ANY_VALUE(worst) > -1 THEN ROUND(
           SUM(part * CASE WHEN day = 0 THEN 1 WHEN day > -1 THEN LN(1 + day) / day END)
           / ANY_VALUE(CASE WHEN total = 0 THEN 1 WHEN total > -1 THEN LN(1 + total) / total END), 8) END AS contribution,
       ROUND(ANY_VALUE(total), 8) AS total_return
FROM named n JOIN days USING (benchmark_id, trade_date) JOIN totals USING (benchmark_id)
GROUP BY 1, 2, 3

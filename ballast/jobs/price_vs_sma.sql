-- Latest adjusted close up to 2026-06-30 against its 50-row moving average.
WITH
ps AS (
  SELECT trade_date, CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM prices_snapshots WHERE trade_date <= DATE '2026-06-30'
),
clean AS (
  SELECT ticker, trade_date, adjusted_close FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, trade_date
           ORDER BY vendor_batch_id DESC, adjusted_close DESC NULLS LAST) AS rn
    FROM ps) WHERE rn = 1 AND adjusted_close > 0
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM clean),
agg AS (SELECT ticker, COUNT(*) AS n, AVG(adjusted_close) AS mean FROM ranked WHERE rn <= 50 GROUP BY ticker)
SELECT r.ticker, r.trade_date, r.adjusted_close, CASE WHEN a.n >= 50 THEN a.mean END AS sma,
       r.adjusted_close / (CASE WHEN a.n >= 50 THEN a.mean END) - 1 AS price_vs_sma
FROM ranked r JOIN agg a ON a.ticker = r.ticker WHERE r.rn = 1

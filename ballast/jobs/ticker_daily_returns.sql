-- Daily returns of each ticker from consecutive clean adjusted closes.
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
)
SELECT * FROM tdr

-- Price keys sent more than once whose closing prices disagree.
WITH
ps AS (
  SELECT trade_date, CAST(ticker AS VARCHAR) AS ticker,
         CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price,
         CAST(vendor_batch_id AS VARCHAR) AS vendor_batch_id
  FROM prices_snapshots
),
g AS (
  SELECT ticker, trade_date, COUNT(*) AS rows, COUNT(DISTINCT vendor_batch_id) AS batches,
         COUNT(close_price) AS valued, MIN(close_price) AS min_close, MAX(close_price) AS max_close,
         MAX(vendor_batch_id) AS kept_batch
  FROM ps GROUP BY 1, 2
)
SELECT ticker, trade_date, CAST(rows AS BIGINT) AS rows, CAST(batches AS BIGINT) AS batches,
       min_close, max_close, kept_batch
FROM g WHERE rows > 1 AND (min_close < max_close OR (valued > 0 AND valued < rows))

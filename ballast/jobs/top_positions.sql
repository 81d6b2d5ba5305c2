-- The five largest positions of each portfolio by value.
WITH h AS (
  SELECT holding_id, portfolio_id, symbol,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         asset_class, theme,
         CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration
  FROM holdings
),
v AS (SELECT *, quantity * price AS value FROM h),
tot AS (SELECT portfolio_id, SUM(value) AS total_value FROM v GROUP BY portfolio_id),
pw AS (
  SELECT v.*, tot.total_value, v.value / NULLIF(tot.total_value, 0) AS weight
  FROM v JOIN tot USING (portfolio_id)
),
top AS (
  SELECT portfolio_id, rank, symbol, asset_class, value, weight FROM (
    SELECT pw.*, CAST(ROW_NUMBER() OVER (PARTITION BY portfolio_id
             ORDER BY value DESC NULLS LAST, symbol ASC, holding_id ASC) AS INTEGER) AS rank
    FROM pw) WHERE rank <= 5
)
SELECT * FROM top

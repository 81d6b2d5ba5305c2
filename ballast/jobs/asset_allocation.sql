-- Value and share of each non-null asset class per portfolio.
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
alloc AS (
  SELECT portfolio_id, asset_class, COALESCE(SUM(value), 0e0) AS value
  FROM v WHERE asset_class IS NOT NULL GROUP BY portfolio_id, asset_class
),
aa AS (
  SELECT portfolio_id, asset_class, value,
         value / NULLIF(SUM(value) OVER (PARTITION BY portfolio_id), 0) AS weight
  FROM alloc
)
SELECT * FROM aa

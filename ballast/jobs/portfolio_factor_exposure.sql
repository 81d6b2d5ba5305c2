-- Weighted beta and duration per portfolio with the weight carrying each.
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
)
SELECT portfolio_id,
       SUM(CASE WHEN weight IS NOT NULL AND beta IS NOT NULL THEN weight * beta END) AS beta_exposure,
       SUM(CASE WHEN weight IS NOT NULL AND beta IS NOT NULL THEN weight END) AS beta_weight,
       SUM(CASE WHEN weight IS NOT NULL AND duration IS NOT NULL THEN weight * duration END) AS duration_exposure,
       SUM(CASE WHEN weight IS NOT NULL AND duration IS NOT NULL THEN weight END) AS duration_weight
FROM pw GROUP BY portfolio_id

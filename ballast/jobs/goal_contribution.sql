-- Monthly contribution reaching a goal of 100,000 after 120 months, at least 0.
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
g AS (
  SELECT portfolio_id,
         COALESCE(SUM(CASE WHEN weight IS NOT NULL THEN weight * (CASE asset_class WHEN 'equities' THEN 6e-2 WHEN 'bonds' THEN 25e-3
       WHEN 'real_assets' THEN 3e-2 WHEN 'cash' THEN 15e-3 ELSE 0e0 END) / 12e0 END), 0e0) AS g,
         COALESCE(SUM(value), 0e0) AS v0
  FROM pw GROUP BY portfolio_id
)
SELECT portfolio_id, g AS monthly_rate, 1e5 AS goal, CAST(120 AS INTEGER) AS months,
       greatest(CASE WHEN g = 0 THEN (1e5 - v0) / 120e0
                     ELSE (1e5 - v0 * pow(1 + g, 120)) * g / (pow(1 + g, 120) - 1) END, 0e0) AS contribution
FROM g

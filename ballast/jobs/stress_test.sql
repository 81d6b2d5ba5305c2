-- Profit and loss of each portfolio under the three stress scenarios.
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
sc(ordinal, name, description) AS (
  VALUES (1, 'equity_shock', 'Equities down 15%, bonds up 2%, gold up 5%'),
         (2, 'rate_spike', 'Rates +150 bps, bonds fall, equities wobble'),
         (3, 'inflation_surprise', 'Inflation surprise boosts commodities and hurts bonds')
),
sh(name, asset_class, shock) AS (
  VALUES ('equity_shock', 'equities', -15e-2), ('equity_shock', 'bonds', 2e-2),
         ('equity_shock', 'real_assets', 5e-2), ('equity_shock', 'cash', 0e0),
         ('rate_spike', 'equities', -3e-2), ('rate_spike', 'bonds', -8e-2),
         ('rate_spike', 'real_assets', 2e-2), ('rate_spike', 'cash', 0e0),
         ('inflation_surprise', 'equities', -4e-2), ('inflation_surprise', 'bonds', -6e-2),
         ('inflation_surprise', 'real_assets', 8e-2), ('inflation_surprise', 'cash', 0e0)
),
ports AS (SELECT portfolio_id, COALESCE(SUM(value), 0e0) AS total_value FROM v GROUP BY portfolio_id),
pnl AS (
  SELECT v.portfolio_id, sc.name, SUM(v.value * COALESCE(sh.shock, 0e0)) AS pnl
  FROM v CROSS JOIN sc
  LEFT JOIN sh ON sh.name = sc.name AND sh.asset_class = v.asset_class
  WHERE v.value IS NOT NULL GROUP BY v.portfolio_id, sc.name
)
SELECT p.portfolio_id, sc.name, sc.description, COALESCE(pnl.pnl, 0e0) AS pnl,
       CASE WHEN p.total_value = 0 THEN 0e0 ELSE COALESCE(pnl.pnl, 0e0) / p.total_value END AS pnl_pct
FROM ports p CROSS JOIN sc
LEFT JOIN pnl ON pnl.portfolio_id = p.portfolio_id AND pnl.name = sc.name

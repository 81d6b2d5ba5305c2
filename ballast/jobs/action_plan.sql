-- Ordered action list per portfolio: rebalancing, concentration, two notes.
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
),
tg(ordinal, asset_class, target) AS (
  VALUES (1, 'equities', 65e-2), (2, 'bonds', 25e-2), (3, 'real_assets', 5e-2), (4, 'cash', 5e-2)
),
ports AS (SELECT portfolio_id, COALESCE(SUM(value), 0e0) AS total_value FROM v GROUP BY portfolio_id),
cand AS (
  SELECT p.portfolio_id, p.total_value, tg.ordinal, tg.asset_class, tg.target,
         aa.asset_class IS NOT NULL AS held, aa.weight
  FROM ports p CROSS JOIN tg
  LEFT JOIN aa ON aa.portfolio_id = p.portfolio_id AND aa.asset_class = tg.asset_class
),
drifts AS (
  SELECT *, (CASE WHEN held THEN weight ELSE 0e0 END) - target AS drift
  FROM cand WHERE NOT (held AND weight IS NULL)
),
reb AS (
  SELECT portfolio_id, CAST(ordinal AS INTEGER) AS ordinal, asset_class, drift,
         CASE WHEN drift > 0 THEN 'Trim' ELSE 'Add' END AS direction,
         abs(drift) * total_value AS amount,
         (CASE WHEN drift > 0 THEN 'Trim' ELSE 'Add' END) || ' approximately $'
           || format('{:,.0f}', abs(drift) * total_value) || ' in ' || asset_class
           || ' to move toward ' || format('{:.0f}', target * 100) || '% target.' AS message
  FROM drifts WHERE abs(drift) >= 2e-2
),
top AS (
  SELECT portfolio_id, rank, symbol, asset_class, value, weight FROM (
    SELECT pw.*, CAST(ROW_NUMBER() OVER (PARTITION BY portfolio_id
             ORDER BY value DESC NULLS LAST, symbol ASC, holding_id ASC) AS INTEGER) AS rank
    FROM pw) WHERE rank <= 5
),
conc AS (
  SELECT portfolio_id, rank, symbol, weight,
         'Reduce ' || symbol || ' which is ' || format('{:.1f}', weight * 100)
           || '% of the portfolio (above 25% limit).' AS message
  FROM top WHERE weight > 25e-2
),
parts AS (
  SELECT portfolio_id, 1 AS part, ordinal AS pos, 'rebalance' AS kind, message FROM reb
  UNION ALL SELECT portfolio_id, 2, rank, 'concentration', message FROM conc
  UNION ALL SELECT DISTINCT portfolio_id, 3, 1, 'note', 'Prioritize tax-advantaged accounts for bond exposure.' FROM h
  UNION ALL SELECT DISTINCT portfolio_id, 3, 2, 'note', 'Favor low-cost ETFs unless single-name conviction is high.' FROM h
)
SELECT portfolio_id, CAST(ROW_NUMBER() OVER (PARTITION BY portfolio_id ORDER BY part, pos) AS INTEGER) AS seq,
       kind, message
FROM parts

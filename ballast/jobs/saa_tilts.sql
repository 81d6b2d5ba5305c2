-- Mean-variance allocation tilts per risk profile from equal base weights.
WITH
dr AS (
  SELECT as_of_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return
  FROM daily_returns
),
uv AS (
  SELECT CAST(asset_class AS VARCHAR) AS asset_class, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(frequency AS VARCHAR) AS frequency, max_lag_days
  FROM universe
),
lst AS (SELECT DISTINCT asset_class, benchmark_id FROM uv WHERE benchmark_id IS NOT NULL),
ser AS (SELECT benchmark_id, as_of_date, AVG(daily_return) AS ret FROM dr WHERE as_of_date <= DATE '2026-06-30' GROUP BY 1, 2),
cdr AS (
  SELECT l.asset_class, s.as_of_date, AVG(s.ret) AS class_return, COUNT(*) AS benchmarks
  FROM ser s JOIN lst l ON l.benchmark_id = s.benchmark_id
  WHERE s.ret IS NOT NULL GROUP BY 1, 2
),
lb AS (
  SELECT as_of_date FROM (SELECT DISTINCT as_of_date FROM dr WHERE as_of_date <= DATE '2026-06-30')
  ORDER BY as_of_date DESC LIMIT 252
),
c AS (SELECT * FROM cdr WHERE as_of_date IN (SELECT as_of_date FROM lb)),
q AS (SELECT asset_class, AVG(class_return) * 252 AS mu FROM c GROUP BY 1 HAVING COUNT(*) >= 227),
nq AS (SELECT COUNT(*) AS n FROM q),
cv AS (
  SELECT x.asset_class AS a, y.asset_class AS b, covar_samp(x.class_return, y.class_return) * 252 AS sigma
  FROM c x JOIN c y ON x.as_of_date = y.as_of_date
  WHERE x.asset_class IN (SELECT asset_class FROM q) AND y.asset_class IN (SELECT asset_class FROM q)
  GROUP BY 1, 2
),
sw AS (SELECT cv.a, SUM(cv.sigma / nq.n) AS sw FROM cv CROSS JOIN nq GROUP BY cv.a),
prof(profile, lam) AS (VALUES ('low', 2e0), ('base', 3e0), ('high', 4e0)),
g AS (
  SELECT prof.profile, prof.lam, q.asset_class, 1e0 / nq.n AS base_weight,
         q.mu - prof.lam * COALESCE(sw.sw, 0e0) AS gradient
  FROM q CROSS JOIN nq CROSS JOIN prof LEFT JOIN sw ON sw.a = q.asset_class
),
d AS (SELECT *, gradient - AVG(gradient) OVER (PARTITION BY profile) AS dm FROM g),
t AS (SELECT *, MAX(abs(dm)) OVER (PARTITION BY profile) AS mx FROM d)
SELECT profile, lam AS risk_aversion, asset_class, base_weight, gradient,
       CASE WHEN mx = 0 THEN 0e0 ELSE dm * 5e-2 / mx END AS tilt,
       base_weight + CASE WHEN mx = 0 THEN 0e0 ELSE dm * 5e-2 / mx END AS proposed_weight
FROM t

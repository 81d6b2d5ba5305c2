-- Pairwise correlation of benchmarks over the 252 panel dates up to 2026-06-30.
WITH
dr AS (
  SELECT as_of_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return
  FROM daily_returns
),
lb AS (
  SELECT as_of_date FROM (SELECT DISTINCT as_of_date FROM dr WHERE as_of_date <= DATE '2026-06-30')
  ORDER BY as_of_date DESC LIMIT 252
),
ser AS (
  SELECT * FROM (
    SELECT benchmark_id, as_of_date, AVG(daily_return) AS ret FROM dr
    WHERE as_of_date IN (SELECT as_of_date FROM lb) GROUP BY 1, 2)
  WHERE ret IS NOT NULL
),
cnt AS (SELECT benchmark_id, COUNT(*) AS n FROM ser GROUP BY 1),
pairs AS (SELECT a.benchmark_id AS benchmark_a, b.benchmark_id AS benchmark_b FROM cnt a JOIN cnt b ON a.benchmark_id < b.benchmark_id),
st AS (
  SELECT x.benchmark_id AS a, y.benchmark_id AS b, COUNT(*) AS shared,
         covar_samp(x.ret, y.ret) AS cv, stddev_samp(x.ret) AS sa, stddev_samp(y.ret) AS sb
  FROM ser x JOIN ser y ON x.as_of_date = y.as_of_date AND x.benchmark_id < y.benchmark_id
  GROUP BY 1, 2
)
SELECT p.benchmark_a, p.benchmark_b, CAST(COALESCE(st.shared, 0) AS BIGINT) AS shared_dates,
       CASE WHEN ca.n >= 227 AND cb.n >= 227 AND st.shared >= 2 AND st.sa <> 0 AND st.sb <> 0
            THEN st.cv / (st.sa * st.sb) END AS correlation
FROM pairs p JOIN cnt ca ON ca.benchmark_id = p.benchmark_a JOIN cnt cb ON cb.benchmark_id = p.benchmark_b
LEFT JOIN st ON st.a = p.benchmark_a AND st.b = p.benchmark_b

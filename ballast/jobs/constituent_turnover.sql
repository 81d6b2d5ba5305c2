-- Members added and removed, and one-way turnover, at each benchmark rebalance.
WITH
bc AS (
  SELECT as_of_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CAST(ticker AS VARCHAR) AS ticker,
         CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight
  FROM benchmark_constituents
),
w AS (SELECT benchmark_id, as_of_date, ticker, COALESCE(SUM(weight), 0e0) AS w FROM bc GROUP BY 1, 2, 3),
d AS (
  SELECT * FROM (
    SELECT benchmark_id, as_of_date,
           LAG(as_of_date) OVER (PARTITION BY benchmark_id ORDER BY as_of_date) AS prev
    FROM (SELECT DISTINCT benchmark_id, as_of_date FROM bc))
  WHERE prev IS NOT NULL
),
nw AS (
  SELECT d.benchmark_id, d.as_of_date, d.prev, w.ticker, w.w
  FROM d JOIN w ON w.benchmark_id = d.benchmark_id AND w.as_of_date = d.as_of_date
),
pw AS (
  SELECT d.benchmark_id, d.as_of_date, d.prev, w.ticker, w.w
  FROM d JOIN w ON w.benchmark_id = d.benchmark_id AND w.as_of_date = d.prev
),
t AS (
  SELECT COALESCE(nw.benchmark_id, pw.benchmark_id) AS benchmark_id,
         COALESCE(nw.as_of_date, pw.as_of_date) AS as_of_date, COALESCE(nw.prev, pw.prev) AS prev,
         nw.ticker IS NOT NULL AS in_now, pw.ticker IS NOT NULL AS in_prev,
         COALESCE(nw.w, 0e0) AS now_w, COALESCE(pw.w, 0e0) AS prev_w
  FROM nw FULL JOIN pw
    ON nw.benchmark_id = pw.benchmark_id AND nw.as_of_date = pw.as_of_date AND nw.ticker = pw.ticker
)
SELECT benchmark_id, as_of_date, prev AS previous_date,
       CAST(COUNT(CASE WHEN in_now THEN 1 END) AS BIGINT) AS members,
       CAST(COUNT(CASE WHEN in_now AND NOT in_prev THEN 1 END) AS BIGINT) AS added,
       CAST(COUNT(CASE WHEN in_prev AND NOT in_now THEN 1 END) AS BIGINT) AS removed,
       0.5 * SUM(abs(now_w - prev_w)) AS turnover
FROM t GROUP BY 1, 2, 3

-- Each return against the 252 panel dates before it.
WITH
dr AS (
  SELECT as_of_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return
  FROM daily_returns
),
ser AS (SELECT benchmark_id, as_of_date, AVG(daily_return) AS ret FROM dr GROUP BY 1, 2),
pnl AS (
  SELECT as_of_date, ROW_NUMBER() OVER (ORDER BY as_of_date) - 1 AS idx
  FROM (SELECT DISTINCT as_of_date FROM dr)
),
s AS (SELECT ser.*, pnl.idx FROM ser JOIN pnl ON pnl.as_of_date = ser.as_of_date)
SELECT benchmark_id, as_of_date, ret AS daily_return,
       CASE WHEN n >= 227 AND sd <> 0 AND ret IS NOT NULL THEN (ret - mean) / sd END AS zscore
FROM (
  SELECT benchmark_id, as_of_date, ret, COUNT(ret) OVER w AS n, AVG(ret) OVER w AS mean,
         stddev_samp(ret) OVER w AS sd
  FROM s WINDOW w AS (PARTITION BY benchmark_id ORDER BY idx RANGE BETWEEN 252 PRECEDING AND 1 PRECEDING))

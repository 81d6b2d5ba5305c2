-- Latest monitoring date, return and rolling volatility per listed benchmark.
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
pnl AS (
  SELECT as_of_date, ROW_NUMBER() OVER (ORDER BY as_of_date) - 1 AS idx
  FROM (SELECT DISTINCT as_of_date FROM dr WHERE as_of_date <= DATE '2026-06-30')
),
s AS (SELECT ser.*, pnl.idx FROM ser JOIN pnl ON pnl.as_of_date = ser.as_of_date),
lat AS (SELECT benchmark_id, MAX(idx) AS li FROM s GROUP BY 1),
lr AS (
  SELECT s.benchmark_id, s.as_of_date AS latest_date, s.ret AS latest_return, s.idx AS li
  FROM s JOIN lat ON lat.benchmark_id = s.benchmark_id AND lat.li = s.idx
),
st AS (
  SELECT s.benchmark_id, COUNT(s.ret) AS n, stddev_samp(s.ret) AS sd
  FROM s JOIN lat ON lat.benchmark_id = s.benchmark_id
  WHERE s.idx BETWEEN lat.li - 251 AND lat.li GROUP BY 1
)
SELECT l.asset_class, l.benchmark_id, lr.latest_date, lr.latest_return,
       CASE WHEN st.n >= 227 THEN st.sd * sqrt(252) END AS volatility
FROM lst l JOIN lr ON lr.benchmark_id = l.benchmark_id LEFT JOIN st ON st.benchmark_id = l.benchmark_id

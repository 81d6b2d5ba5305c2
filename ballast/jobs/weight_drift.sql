-- Weight change of each member between a benchmark's two latest snapshots.
WITH
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
d AS (
  SELECT benchmark_id, as_of_date,
         DENSE_RANK() OVER (PARTITION BY benchmark_id ORDER BY as_of_date DESC) AS rk
  FROM (SELECT DISTINCT benchmark_id, as_of_date FROM bc)
),
dd AS (
  SELECT benchmark_id, MAX(CASE WHEN rk = 1 THEN as_of_date END) AS now_d,
         MAX(CASE WHEN rk = 2 THEN as_of_date END) AS prev_d
  FROM d GROUP BY benchmark_id
),
s AS (
  SELECT bc.benchmark_id, bc.ticker, dd.now_d, dd.prev_d,
         SUM(CASE WHEN bc.as_of_date = dd.now_d THEN COALESCE(bc.weight, 0e0) ELSE 0e0 END) AS weight_now,
         SUM(CASE WHEN bc.as_of_date = dd.prev_d THEN COALESCE(bc.weight, 0e0) ELSE 0e0 END) AS weight_prev
  FROM bc JOIN dd ON bc.benchmark_id = dd.benchmark_id
  WHERE bc.as_of_date = dd.now_d OR bc.as_of_date = dd.prev_d
  GROUP BY 1, 2, 3, 4
)
SELECT benchmark_id, ticker, now_d AS as_of_date, prev_d AS previous_date, weight_now, weight_prev,
       weight_now - weight_prev AS drift
FROM s

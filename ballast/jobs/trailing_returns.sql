-- Compounded 1, 3, 6 and 12-month USD returns up to 2026-06-30, latest load per key.
WITH
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
),
kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY benchmark_id, trade_date
           ORDER BY load_timestamp DESC, total_return_usd DESC NULLS LAST,
                    fx_rate_to_usd DESC NULLS LAST) AS rn
    FROM fx) WHERE rn = 1
),
tr AS (
  SELECT benchmark_id,
         CASE WHEN COUNT(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 1 MONTH AS DATE) THEN total_return_usd END) = 0 THEN NULL
              ELSE product(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 1 MONTH AS DATE) THEN 1 + total_return_usd END) - 1 END AS return_1m,
         CASE WHEN COUNT(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 3 MONTH AS DATE) THEN total_return_usd END) = 0 THEN NULL
              ELSE product(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 3 MONTH AS DATE) THEN 1 + total_return_usd END) - 1 END AS return_3m,
         CASE WHEN COUNT(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE) THEN total_return_usd END) = 0 THEN NULL
              ELSE product(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE) THEN 1 + total_return_usd END) - 1 END AS return_6m,
         CASE WHEN COUNT(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) THEN total_return_usd END) = 0 THEN NULL
              ELSE product(CASE WHEN trade_date > CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) THEN 1 + total_return_usd END) - 1 END AS return_12m
  FROM kept WHERE trade_date > CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AND trade_date <= DATE '2026-06-30'
  GROUP BY benchmark_id
)
SELECT * FROM tr

-- Trailing returns with current and worst drawdown per benchmark.
WITH
fx AS (
  SELECT trade_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id, CASE WHEN isnan(total_return_usd) THEN NULL ELSE total_return_usd END AS total_return_usd,
         CASE WHEN isnan(fx_rate_to_usd) THEN NULL ELSE fx_rate_to_usd END AS fx_rate_to_usd, load_timestamp
  FROM benchmark_returns_fx
),
mr AS (
  SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, benchmark_id,
         CASE WHEN COUNT(total_return_usd) = 0 THEN NULL
              ELSE product(1 + total_return_usd) - 1 END AS monthly_return
  FROM fx GROUP BY 1, 2
),
cum AS (
  SELECT month, benchmark_id,
         SUM(monthly_return) OVER (PARTITION BY benchmark_id ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_return
  FROM mr
),
dd AS (
  SELECT month, benchmark_id, cum_return,
         cum_return - MAX(cum_return) OVER (PARTITION BY benchmark_id ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown
  FROM cum
),
worst AS (SELECT benchmark_id, MIN(drawdown) AS worst_drawdown FROM dd GROUP BY 1),
worst_m AS (
  SELECT dd.benchmark_id, MIN(dd.month) AS worst_month
  FROM dd JOIN worst ON dd.benchmark_id = worst.benchmark_id AND dd.drawdown = worst.worst_drawdown
  GROUP BY 1
),
last_m AS (SELECT benchmark_id, MAX(month) AS latest_month FROM dd GROUP BY 1),
ds AS (
  SELECT l.benchmark_id, w.worst_drawdown, wm.worst_month, l.latest_month, d.drawdown AS current_drawdown
  FROM last_m l JOIN worst w ON w.benchmark_id = l.benchmark_id
  LEFT JOIN worst_m wm ON wm.benchmark_id = l.benchmark_id
  JOIN dd d ON d.benchmark_id = l.benchmark_id AND d.month = l.latest_month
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
SELECT ds.benchmark_id, m.benchmark_name, tr.return_1m, tr.return_3m, tr.return_6m, tr.return_12m,
       ds.current_drawdown, ds.worst_drawdown
FROM ds LEFT JOIN tr ON tr.benchmark_id = ds.benchmark_id
LEFT JOIN benchmark_master m ON m.benchmark_id = ds.benchmark_id

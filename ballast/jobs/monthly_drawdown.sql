-- Running sum of monthly returns and its distance below the running peak.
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
)
SELECT * FROM dd

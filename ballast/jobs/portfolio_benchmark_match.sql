-- The index that each portfolio's shares resemble most on 2026-06-30.
WITH members AS (
    SELECT benchmark_id, ticker, max(weight) AS weight
    FROM benchmark_constituents
    WHERE as_of_date <= DATE '2026-06-30' AND (next_rebalance_date IS NULL OR next_rebalance_date > DATE '2026-06-30')
      AND ticker IS NOT NULL AND weight > 0 AND NOT isnan(weight)
    GROUP BY ALL
), index_weights AS (
    SELECT benchmark_id, ticker, weight / sum(weight) OVER (PARTITION BY benchmark_id) AS weight FROM members
), shares AS (
    SELECT portfolio_id, symbol, sum(quantity * price) AS value
    FROM holdings
    WHERE symbol IN (SELECT ticker FROM members) AND NOT isnan(quantity) AND NOT isnan(price)
    GROUP BY ALL HAVING sum(quantity * price) > 0
), share_weights AS (
    SELECT portfolio_id, symbol, value / sum(value) OVER (PARTITION BY portfolio_id) AS weight FROM shares
), common AS (
    SELECT portfolio_id, benchmark_id, round(sum(least(s.weight, i.weight)), 8) AS overlap, count(*) AS common_tickers
    FROM share_weights s JOIN index_weights i ON i.ticker = s.symbol
    GROUP BY ALL
)
SELECT portfolio_id, benchmark_id, overlap, common_tickers
FROM common
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY overlap DESC, benchmark_id) = 1

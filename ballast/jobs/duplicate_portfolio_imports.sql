-- Portfolios holding a lot on more than one row, and whether every lot came exactly twice.
WITH
lots AS (SELECT portfolio_id, holding_id, COUNT(*) AS c FROM holdings GROUP BY 1, 2),
per AS (SELECT portfolio_id, SUM(c) AS rows, COUNT(*) AS d, MIN(c) AS lo, MAX(c) AS hi FROM lots GROUP BY 1)
SELECT portfolio_id, CAST(rows AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_holdings,
       CAST(rows - d AS BIGINT) AS repeated_rows, (lo = 2 AND hi = 2) AS imported_twice
FROM per WHERE rows > d

-- Days on which more than half of a market's active benchmarks report, but this one doesn't.
WITH reported AS (
    SELECT DISTINCT benchmark_id, trade_date FROM benchmark_returns
), spans AS (
    SELECT r.benchmark_id, any_value(coalesce(m.currency, 'none')) AS market, min(trade_date) AS first, max(trade_date) AS last
    FROM reported r LEFT JOIN benchmark_master m USING (benchmark_id)
    GROUP BY r.benchmark_id
), counted AS (
    SELECT s.market, d.trade_date, count(*) AS active, count(r.benchmark_id) AS reporting
    FROM (SELECT DISTINCT trade_date FROM reported) d
    JOIN spans s ON d.trade_date BETWEEN s.first AND s.last
    LEFT JOIN reported r ON r.benchmark_id = s.benchmark_id AND r.trade_date = d.trade_date
    GROUP BY ALL
)
SELECT s.benchmark_id, c.trade_date, c.active, c.reporting
FROM counted c JOIN spans s ON s.market = c.market AND c.trade_date BETWEEN s.first AND s.last
WHERE 2 * c.reporting > c.active
  AND NOT EXISTS (SELECT 1 FROM reported r WHERE r.benchmark_id = s.benchmark_id AND r.trade_date = c.trade_date)

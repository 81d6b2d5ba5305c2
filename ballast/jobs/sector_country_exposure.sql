-- Newest-snapshot weight by sector, country, both and in total.
WITH
bc AS (
  SELECT as_of_date, next_rebalance_date, CAST(benchmark_id AS VARCHAR) AS benchmark_id,
         CAST(ticker AS VARCHAR) AS ticker, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, CAST(sector AS VARCHAR) AS sector,
         CAST(country AS VARCHAR) AS country, CAST(currency AS VARCHAR) AS currency
  FROM benchmark_constituents
),
newest AS (
  SELECT bc.* FROM bc WHERE bc.as_of_date = (SELECT MAX(as_of_date) FROM bc)
),
lc AS (
  SELECT n.as_of_date, n.benchmark_id, m.benchmark_name, n.ticker, n.weight, n.sector, n.country
  FROM newest n JOIN benchmark_master m ON m.benchmark_id = n.benchmark_id
)
SELECT benchmark_id, 'sector' AS level, sector, CAST(NULL AS VARCHAR) AS country,
       COALESCE(SUM(weight), 0e0) AS weight, COUNT(*) AS members FROM lc GROUP BY benchmark_id, sector
UNION ALL
SELECT benchmark_id, 'country', CAST(NULL AS VARCHAR), country, COALESCE(SUM(weight), 0e0), COUNT(*)
FROM lc GROUP BY benchmark_id, country
UNION ALL
SELECT benchmark_id, 'sector_country', sector, country, COALESCE(SUM(weight), 0e0), COUNT(*)
FROM lc GROUP BY benchmark_id, sector, country
UNION ALL
SELECT benchmark_id, 'total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), COALESCE(SUM(weight), 0e0), COUNT(*)
FROM lc GROUP BY benchmark_id

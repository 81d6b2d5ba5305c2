-- One alert per asset class with coverage below 80%.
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
expd AS (SELECT asset_class, COUNT(benchmark_id) AS expected FROM uv GROUP BY asset_class),
seen AS (SELECT DISTINCT benchmark_id FROM dr WHERE as_of_date <= DATE '2026-06-30'),
act AS (SELECT l.asset_class, COUNT(*) AS actual FROM lst l JOIN seen s ON s.benchmark_id = l.benchmark_id GROUP BY l.asset_class),
cov AS (
  SELECT e.asset_class, CAST(e.expected AS BIGINT) AS expected,
         CAST(COALESCE(a.actual, 0) AS BIGINT) AS actual,
         CASE WHEN e.expected = 0 THEN 1e0 ELSE COALESCE(a.actual, 0) / e.expected END AS coverage
  FROM expd e LEFT JOIN act a ON a.asset_class = e.asset_class
)
SELECT asset_class, coverage,
       'Data quality alert: ' || asset_class || ' coverage ' || format('{:.1f}', coverage * 100) || '%' || ' on 2026-06-30' AS title,
       'Data coverage for ' || asset_class || ' fell below the threshold on 2026-06-30.' || chr(10) || chr(10)
         || '- Coverage: ' || format('{:.1f}', coverage * 100) || '%' || chr(10) || chr(10)
         || 'Please review data ingestion and vendor feeds.' AS body
FROM cov WHERE coverage < 8e-1

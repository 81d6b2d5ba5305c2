-- Holdings with the declared schema, NaN read as null.
WITH h AS (
  SELECT CAST(holding_id AS BIGINT) AS holding_id, CAST(portfolio_id AS BIGINT) AS portfolio_id,
         CAST(symbol AS VARCHAR) AS symbol,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CAST(asset_class AS VARCHAR) AS asset_class, CAST(theme AS VARCHAR) AS theme,
         CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration
  FROM holdings
)
SELECT * FROM h

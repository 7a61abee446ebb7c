-- Baskets per area, the tiered minimum support and the count a set needs.
WITH lines AS (
  SELECT mykey, item_id,
         nullif(store_id, 'null') AS s, nullif(province_code, 'null') AS p,
         nullif(city_code, 'null') AS c, nullif(ad_code, 'null') AS d
  FROM order_lines WHERE item_id IS NOT NULL
), areas AS (
  SELECT 'store' AS area_level, s AS area_key, mykey FROM lines WHERE s IS NOT NULL
  UNION ALL SELECT 'province', p, mykey FROM lines WHERE p IS NOT NULL
  UNION ALL SELECT 'city', c, mykey FROM lines WHERE c IS NOT NULL
  UNION ALL SELECT 'district', d, mykey FROM lines WHERE d IS NOT NULL
), counts AS (
  SELECT area_level, area_key, count(DISTINCT mykey) AS n_baskets FROM areas GROUP BY 1, 2
), tiers AS (
  SELECT *, CASE WHEN n_baskets < 50 THEN NULL
                 WHEN n_baskets < 200 THEN 4.0::DOUBLE / n_baskets
                 WHEN n_baskets < 400 THEN 0.05::DOUBLE
                 WHEN n_baskets < 1000 THEN 0.01::DOUBLE
                 WHEN n_baskets < 10000 THEN 0.005::DOUBLE
                 ELSE 0.001::DOUBLE END AS min_support
  FROM counts
)
SELECT area_level, area_key, n_baskets, min_support,
       CAST(ceil(min_support * n_baskets) AS BIGINT) AS min_count
FROM tiers

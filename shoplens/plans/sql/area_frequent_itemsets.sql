-- Frequent single items and pairs per area, support from the basket-count tiers.
WITH lines AS (
  SELECT mykey, item_id,
         nullif(store_id, 'null') AS s, nullif(province_code, 'null') AS p,
         nullif(city_code, 'null') AS c, nullif(ad_code, 'null') AS d
  FROM order_lines WHERE item_id IS NOT NULL
), areas AS (
  SELECT 'store' AS area_level, s AS area_key, mykey, item_id FROM lines WHERE s IS NOT NULL
  UNION ALL SELECT 'province', p, mykey, item_id FROM lines WHERE p IS NOT NULL
  UNION ALL SELECT 'city', c, mykey, item_id FROM lines WHERE c IS NOT NULL
  UNION ALL SELECT 'district', d, mykey, item_id FROM lines WHERE d IS NOT NULL
), items AS (
  SELECT DISTINCT area_level, area_key, mykey, item_id FROM areas
), counts AS (
  SELECT area_level, area_key, count(DISTINCT mykey) AS n_baskets FROM items GROUP BY 1, 2
), mined AS (
  SELECT area_level, area_key, n_baskets, CAST(ceil(min_support * n_baskets) AS BIGINT) AS min_count
  FROM (SELECT *, CASE WHEN n_baskets < 50 THEN NULL
                 WHEN n_baskets < 200 THEN 4.0::DOUBLE / n_baskets
                 WHEN n_baskets < 400 THEN 0.05::DOUBLE
                 WHEN n_baskets < 1000 THEN 0.01::DOUBLE
                 WHEN n_baskets < 10000 THEN 0.005::DOUBLE
                 ELSE 0.001::DOUBLE END AS min_support FROM counts)
  WHERE min_support IS NOT NULL
), singles AS (
  SELECT i.area_level, i.area_key, i.item_id, count(*) AS freq, any_value(m.n_baskets) AS n_baskets
  FROM items i JOIN mined m USING (area_level, area_key)
  GROUP BY i.area_level, i.area_key, i.item_id
  HAVING count(*) >= any_value(m.min_count)
), frequent_items AS (
  SELECT i.* FROM items i JOIN singles s USING (area_level, area_key, item_id)
), pairs AS (
  SELECT a.area_level, a.area_key, a.item_id AS item_a, b.item_id AS item_b, count(*) AS freq
  FROM frequent_items a JOIN frequent_items b
    ON a.area_level = b.area_level AND a.area_key = b.area_key AND a.mykey = b.mykey
   AND a.item_id < b.item_id
  GROUP BY 1, 2, 3, 4
), frequent_pairs AS (
  SELECT p.*, m.n_baskets FROM pairs p JOIN mined m USING (area_level, area_key)
  WHERE p.freq >= m.min_count
)
SELECT area_level, area_key, item_id AS item_a, NULL::VARCHAR AS item_b, freq,
       freq::DOUBLE / n_baskets AS support
FROM singles
UNION ALL
SELECT area_level, area_key, item_a, item_b, freq, freq::DOUBLE / n_baskets AS support
FROM frequent_pairs

-- Each basket's distinct items under each area level.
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
)
SELECT area_level, area_key, mykey, list_sort(list_distinct(list(item_id))) AS items
FROM areas GROUP BY area_level, area_key, mykey

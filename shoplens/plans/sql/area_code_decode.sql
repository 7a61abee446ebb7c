-- Distinct area keys expanded into store, province, city and district columns.
WITH keys AS (
  SELECT DISTINCT area_level, area_key FROM (
    SELECT 'store' AS area_level, nullif(store_id, 'null') AS area_key FROM order_lines
    UNION ALL SELECT 'province', nullif(province_code, 'null') FROM order_lines
    UNION ALL SELECT 'city', nullif(city_code, 'null') FROM order_lines
    UNION ALL SELECT 'district', nullif(ad_code, 'null') FROM order_lines
  ) WHERE area_key IS NOT NULL
), shaped AS (
  SELECT *, area_level <> 'store' AND length(area_key) = 6 AS six,
         CASE WHEN substr(area_key, 3, 4) = '0000' THEN 'province'
              WHEN substr(area_key, 5, 2) = '00' THEN 'city' ELSE 'district' END AS kind
  FROM keys
)
SELECT area_level, area_key,
       CASE WHEN area_level = 'store' THEN area_key END AS store_id,
       CASE WHEN six THEN substr(area_key, 1, 2) || '0000'
            WHEN area_level = 'province' THEN area_key END AS province_code,
       CASE WHEN six AND kind IN ('city', 'district') THEN substr(area_key, 1, 4) || '00'
            WHEN NOT six AND area_level = 'city' THEN area_key END AS city_code,
       CASE WHEN six AND kind = 'district' THEN area_key
            WHEN NOT six AND area_level = 'district' THEN area_key END AS ad_code
FROM shaped

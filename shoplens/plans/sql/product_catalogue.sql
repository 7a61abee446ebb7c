-- Distinct products with their channel and store name, both known.
SELECT DISTINCT p.id, p.content_name, p.channel_id, s.store_name
FROM products p LEFT JOIN stores s ON s.store_id = p.store_id
WHERE p.channel_id IS NOT NULL AND s.store_name IS NOT NULL

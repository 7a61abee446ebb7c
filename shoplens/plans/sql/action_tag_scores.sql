-- Weighted scores per action, customer and tag, without clipping.
WITH src AS (SELECT * FROM tag_actions WHERE customer_id IS NOT NULL AND tag_level4_id IS NOT NULL AND score IS NOT NULL AND diffday IS NOT NULL AND diffday >= 0)
SELECT action, customer_id, tag_level4_id, sum(score * ln(1 + diffday) * CASE action WHEN 'request' THEN 0.1 WHEN 'add' THEN 1.0 WHEN 'order' THEN 0.5 END) AS score
FROM src WHERE CASE action WHEN 'request' THEN 0.1 WHEN 'add' THEN 1.0 WHEN 'order' THEN 0.5 END > 0
GROUP BY action, customer_id, tag_level4_id

-- Intercept-first feature arrays of the complete labelled rows.
SELECT id,
       [1.0, visits_30d, orders_30d, spend_30d, days_since_order, coupons, fresh_share, member_level, is_member]::DOUBLE[] AS features,
       label::DOUBLE AS label
FROM feature_rows
WHERE visits_30d IS NOT NULL AND orders_30d IS NOT NULL AND spend_30d IS NOT NULL
  AND days_since_order IS NOT NULL AND coupons IS NOT NULL AND fresh_share IS NOT NULL
  AND member_level IS NOT NULL AND is_member IS NOT NULL AND label IS NOT NULL

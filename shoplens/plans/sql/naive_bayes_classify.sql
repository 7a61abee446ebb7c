-- Multinomial naive Bayes with smoothing 1 and an unsmoothed prior.
WITH rows AS (SELECT * FROM feature_rows WHERE visits_30d IS NOT NULL AND orders_30d IS NOT NULL AND spend_30d IS NOT NULL AND days_since_order IS NOT NULL AND coupons IS NOT NULL AND fresh_share IS NOT NULL AND member_level IS NOT NULL AND is_member IS NOT NULL AND label IS NOT NULL),
c0 AS (SELECT count(*)::DOUBLE AS n0, sum(visits_30d) AS s0, sum(orders_30d) AS s1, sum(spend_30d) AS s2, sum(days_since_order) AS s3, sum(coupons) AS s4, sum(fresh_share) AS s5, sum(member_level) AS s6, sum(is_member) AS s7 FROM rows WHERE label = 0),
c1 AS (SELECT count(*)::DOUBLE AS n1, sum(visits_30d) AS s0, sum(orders_30d) AS s1, sum(spend_30d) AS s2, sum(days_since_order) AS s3, sum(coupons) AS s4, sum(fresh_share) AS s5, sum(member_level) AS s6, sum(is_member) AS s7 FROM rows WHERE label = 1),
scores AS (
  SELECT id, ln(n0 / (n0 + n1)) + visits_30d * ln((c0.s0 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + orders_30d * ln((c0.s1 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + spend_30d * ln((c0.s2 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + days_since_order * ln((c0.s3 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + coupons * ln((c0.s4 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + fresh_share * ln((c0.s5 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + member_level * ln((c0.s6 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) + is_member * ln((c0.s7 + 1) / ((c0.s0 + c0.s1 + c0.s2 + c0.s3 + c0.s4 + c0.s5 + c0.s6 + c0.s7) + 8)) AS l0, ln(n1 / (n0 + n1)) + visits_30d * ln((c1.s0 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + orders_30d * ln((c1.s1 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + spend_30d * ln((c1.s2 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + days_since_order * ln((c1.s3 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + coupons * ln((c1.s4 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + fresh_share * ln((c1.s5 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + member_level * ln((c1.s6 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) + is_member * ln((c1.s7 + 1) / ((c1.s0 + c1.s1 + c1.s2 + c1.s3 + c1.s4 + c1.s5 + c1.s6 + c1.s7) + 8)) AS l1
  FROM rows, c0, c1
)
SELECT id, CASE WHEN l1 > l0 THEN 1.0 ELSE 0.0 END AS prediction,
       exp(l0 - greatest(l0, l1)) / (exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) AS prob_0,
       exp(l1 - greatest(l0, l1)) / (exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) AS prob_1
FROM scores

-- Accuracy and mean clamped log loss of the given model's probabilities.
WITH rows AS (
  SELECT id, label::DOUBLE AS label,
         ln(1 + visits_30d) AS y0,
         ln(1 + orders_30d) AS y1,
         ln(1 + spend_30d) AS y2,
         ln(1 + days_since_order) AS y3,
         ln(1 + coupons) AS y4,
         ln(1 + fresh_share) AS y5,
         ln(1 + member_level) AS y6,
         ln(1 + is_member) AS y7
  FROM feature_rows WHERE visits_30d IS NOT NULL AND orders_30d IS NOT NULL AND spend_30d IS NOT NULL AND days_since_order IS NOT NULL AND coupons IS NOT NULL AND fresh_share IS NOT NULL AND member_level IS NOT NULL AND is_member IS NOT NULL AND label IS NOT NULL
), fitted AS (
  SELECT *,
         min(y0) OVER () AS lo0, max(y0) OVER () AS hi0,
         min(y1) OVER () AS lo1, max(y1) OVER () AS hi1,
         min(y2) OVER () AS lo2, max(y2) OVER () AS hi2,
         min(y3) OVER () AS lo3, max(y3) OVER () AS hi3,
         min(y4) OVER () AS lo4, max(y4) OVER () AS hi4,
         min(y5) OVER () AS lo5, max(y5) OVER () AS hi5,
         min(y6) OVER () AS lo6, max(y6) OVER () AS hi6,
         min(y7) OVER () AS lo7, max(y7) OVER () AS hi7
  FROM rows
), scaled AS (
  SELECT id, label, [CASE WHEN hi0 = lo0 THEN y0 ELSE (y0 - lo0) / (hi0 - lo0) END, CASE WHEN hi1 = lo1 THEN y1 ELSE (y1 - lo1) / (hi1 - lo1) END, CASE WHEN hi2 = lo2 THEN y2 ELSE (y2 - lo2) / (hi2 - lo2) END, CASE WHEN hi3 = lo3 THEN y3 ELSE (y3 - lo3) / (hi3 - lo3) END, CASE WHEN hi4 = lo4 THEN y4 ELSE (y4 - lo4) / (hi4 - lo4) END, CASE WHEN hi5 = lo5 THEN y5 ELSE (y5 - lo5) / (hi5 - lo5) END, CASE WHEN hi6 = lo6 THEN y6 ELSE (y6 - lo6) / (hi6 - lo6) END, CASE WHEN hi7 = lo7 THEN y7 ELSE (y7 - lo7) / (hi7 - lo7) END]::DOUBLE[] AS x FROM fitted
), scored AS (SELECT id, label, 1 / (1 + exp(-(-3.0 + list_sum(x)))) AS p FROM scaled)
SELECT count(*) AS n_rows,
       avg(CASE WHEN (p > 0.5) = (label = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(label * ln(least(greatest(p, 1e-5), 1 - 1e-5)) + (1 - label) * ln(1 - least(greatest(p, 1e-5), 1 - 1e-5)))) AS log_loss
FROM scored

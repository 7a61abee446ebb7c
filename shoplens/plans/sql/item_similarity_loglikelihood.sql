-- Log-likelihood ratio similarity of the tags' co-occurrence.
WITH prefs AS (
  SELECT customer_id AS u, tag_level4_id AS i, score AS s FROM (
WITH src AS (SELECT * FROM tag_actions WHERE customer_id IS NOT NULL AND tag_level4_id IS NOT NULL AND score IS NOT NULL AND diffday IS NOT NULL AND diffday >= 0),
b1_stats AS (
  SELECT action, count(*)::HUGEINT AS n, sum(score)::HUGEINT AS sx,
         sum(score::HUGEINT * score) AS sxx
  FROM src GROUP BY action
), b1_m AS (
  SELECT *, sign(sx) * ((2 * abs(sx) * 1000000 + n) // (2 * n)) AS m6 FROM b1_stats
), b1_v AS (
  SELECT *, (2 * (sxx * 1000000000000 - 2 * m6 * sx * 1000000 + n * m6 * m6) + n * 10000000000)
            // (2 * n * 10000000000) AS v2 FROM b1_m
), b1_s AS (
  SELECT *, floor(10 * sqrt(v2::DOUBLE) + 0.5)::HUGEINT AS s2 FROM b1_v
), b1 AS (
  SELECT action, n::BIGINT AS n, m6 / 1000000.0 AS mean, v2 / 100.0 AS variance, s2 / 100.0 AS sigma,
         sign(m6 - 3 * s2 * 10000) * ((2 * abs(m6 - 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS lo,
         sign(m6 + 3 * s2 * 10000) * ((2 * abs(m6 + 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS hi
  FROM b1_s
),
k1 AS (
  SELECT src.* FROM src JOIN b1 USING (action) WHERE b1.lo <= score AND score <= b1.hi
),
b2_stats AS (
  SELECT action, count(*)::HUGEINT AS n, sum(score)::HUGEINT AS sx,
         sum(score::HUGEINT * score) AS sxx
  FROM k1 GROUP BY action
), b2_m AS (
  SELECT *, sign(sx) * ((2 * abs(sx) * 1000000 + n) // (2 * n)) AS m6 FROM b2_stats
), b2_v AS (
  SELECT *, (2 * (sxx * 1000000000000 - 2 * m6 * sx * 1000000 + n * m6 * m6) + n * 10000000000)
            // (2 * n * 10000000000) AS v2 FROM b2_m
), b2_s AS (
  SELECT *, floor(10 * sqrt(v2::DOUBLE) + 0.5)::HUGEINT AS s2 FROM b2_v
), b2 AS (
  SELECT action, n::BIGINT AS n, m6 / 1000000.0 AS mean, v2 / 100.0 AS variance, s2 / 100.0 AS sigma,
         sign(m6 - 3 * s2 * 10000) * ((2 * abs(m6 - 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS lo,
         sign(m6 + 3 * s2 * 10000) * ((2 * abs(m6 + 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS hi
  FROM b2_s
),
k2 AS (
  SELECT k1.* FROM k1 JOIN b2 USING (action) WHERE b2.lo <= score AND score <= b2.hi
),
b3_stats AS (
  SELECT action, count(*)::HUGEINT AS n, sum(score)::HUGEINT AS sx,
         sum(score::HUGEINT * score) AS sxx
  FROM k2 GROUP BY action
), b3_m AS (
  SELECT *, sign(sx) * ((2 * abs(sx) * 1000000 + n) // (2 * n)) AS m6 FROM b3_stats
), b3_v AS (
  SELECT *, (2 * (sxx * 1000000000000 - 2 * m6 * sx * 1000000 + n * m6 * m6) + n * 10000000000)
            // (2 * n * 10000000000) AS v2 FROM b3_m
), b3_s AS (
  SELECT *, floor(10 * sqrt(v2::DOUBLE) + 0.5)::HUGEINT AS s2 FROM b3_v
), b3 AS (
  SELECT action, n::BIGINT AS n, m6 / 1000000.0 AS mean, v2 / 100.0 AS variance, s2 / 100.0 AS sigma,
         sign(m6 - 3 * s2 * 10000) * ((2 * abs(m6 - 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS lo,
         sign(m6 + 3 * s2 * 10000) * ((2 * abs(m6 + 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS hi
  FROM b3_s
),
k3 AS (
  SELECT k2.* FROM k2 JOIN b3 USING (action) WHERE b3.lo <= score AND score <= b3.hi
)
SELECT customer_id, tag_level4_id, sum(score * ln(1 + diffday) * CASE action WHEN 'request' THEN 0.1 WHEN 'add' THEN 1.0 WHEN 'order' THEN 0.5 END) AS score
FROM k3 WHERE CASE action WHEN 'request' THEN 0.1 WHEN 'add' THEN 1.0 WHEN 'order' THEN 0.5 END > 0
GROUP BY customer_id, tag_level4_id
  )
), istats AS (
  SELECT i, count(*) AS n, sum(s * s) AS q FROM prefs GROUP BY i
), pairs AS (
  SELECT a.i AS item_a, b.i AS item_b, count(*) AS c, sum(a.s * b.s) AS dot
  FROM prefs a JOIN prefs b ON a.u = b.u AND a.i < b.i
  GROUP BY 1, 2
), j AS (
  SELECT p.*, sa.n AS n_a, sb.n AS n_b, sa.q AS q_a, sb.q AS q_b
  FROM pairs p JOIN istats sa ON sa.i = p.item_a JOIN istats sb ON sb.i = p.item_b
), nn AS (SELECT count(DISTINCT u) AS nn FROM prefs)
SELECT item_a, item_b, 1 - 1 / (1 + greatest(2 * (((CASE WHEN ((c::DOUBLE + (n_a - c)::DOUBLE) + ((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) > 0 THEN ((c::DOUBLE + (n_a - c)::DOUBLE) + ((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) * ln(((c::DOUBLE + (n_a - c)::DOUBLE) + ((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE))) ELSE 0 END) - (CASE WHEN (c::DOUBLE + (n_a - c)::DOUBLE) > 0 THEN (c::DOUBLE + (n_a - c)::DOUBLE) * ln((c::DOUBLE + (n_a - c)::DOUBLE)) ELSE 0 END) - (CASE WHEN ((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) > 0 THEN ((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) * ln(((n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) ELSE 0 END)) + ((CASE WHEN ((c::DOUBLE + (n_b - c)::DOUBLE) + ((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) > 0 THEN ((c::DOUBLE + (n_b - c)::DOUBLE) + ((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) * ln(((c::DOUBLE + (n_b - c)::DOUBLE) + ((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE))) ELSE 0 END) - (CASE WHEN (c::DOUBLE + (n_b - c)::DOUBLE) > 0 THEN (c::DOUBLE + (n_b - c)::DOUBLE) * ln((c::DOUBLE + (n_b - c)::DOUBLE)) ELSE 0 END) - (CASE WHEN ((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) > 0 THEN ((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) * ln(((n_a - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) ELSE 0 END)) - ((CASE WHEN (c::DOUBLE + (n_a - c)::DOUBLE + (n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) > 0 THEN (c::DOUBLE + (n_a - c)::DOUBLE + (n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE) * ln((c::DOUBLE + (n_a - c)::DOUBLE + (n_b - c)::DOUBLE + (nn - n_a - n_b + c)::DOUBLE)) ELSE 0 END) - (CASE WHEN c::DOUBLE > 0 THEN c::DOUBLE * ln(c::DOUBLE) ELSE 0 END) - (CASE WHEN (n_a - c)::DOUBLE > 0 THEN (n_a - c)::DOUBLE * ln((n_a - c)::DOUBLE) ELSE 0 END) - (CASE WHEN (n_b - c)::DOUBLE > 0 THEN (n_b - c)::DOUBLE * ln((n_b - c)::DOUBLE) ELSE 0 END) - (CASE WHEN (nn - n_a - n_b + c)::DOUBLE > 0 THEN (nn - n_a - n_b + c)::DOUBLE * ln((nn - n_a - n_b + c)::DOUBLE) ELSE 0 END))), 0)) AS similarity FROM j, nn

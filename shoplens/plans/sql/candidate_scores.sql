-- Predicted scores of unseen tags from a customer's top tags and their neighbours.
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
), pairs AS (
  SELECT a.i AS item_a, b.i AS item_b, count(*)::DOUBLE AS sim
  FROM prefs a JOIN prefs b ON a.u = b.u AND a.i < b.i GROUP BY 1, 2
), both_dirs AS (
  SELECT item_a AS item, item_b AS neighbour, sim FROM pairs
  UNION ALL SELECT item_b, item_a, sim FROM pairs
), neighbours AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY round(sim, 9) DESC, neighbour) AS rank
    FROM both_dirs) WHERE rank <= 100
), used AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY u ORDER BY round(s, 9) DESC) AS rank FROM prefs) WHERE rank <= 10
), cands AS (
  SELECT used.u, n.item AS i, sum(n.sim * used.s) / sum(abs(n.sim)) AS score, count(*) AS n_contrib
  FROM used JOIN neighbours n ON n.neighbour = used.i
  GROUP BY 1, 2 HAVING count(*) >= 2
), unseen AS (
  SELECT c.* FROM cands c ANTI JOIN prefs p ON p.u = c.u AND p.i = c.i
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(score, 6) DESC, i) AS r FROM unseen
  ) WHERE r <= 10
)
SELECT u AS customer_id, i AS tag_level4_id, score, n_contrib::INTEGER AS n_contrib FROM unseen

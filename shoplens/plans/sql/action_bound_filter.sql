-- Rows strictly inside one pass of per-action bounds fitted on the whole table.
WITH src AS (SELECT * FROM tag_actions WHERE score IS NOT NULL),
b_stats AS (
  SELECT action, count(*)::HUGEINT AS n, sum(score)::HUGEINT AS sx,
         sum(score::HUGEINT * score) AS sxx
  FROM src GROUP BY action
), b_m AS (
  SELECT *, sign(sx) * ((2 * abs(sx) * 1000000 + n) // (2 * n)) AS m6 FROM b_stats
), b_v AS (
  SELECT *, (2 * (sxx * 1000000000000 - 2 * m6 * sx * 1000000 + n * m6 * m6) + n * 10000000000)
            // (2 * n * 10000000000) AS v2 FROM b_m
), b_s AS (
  SELECT *, floor(10 * sqrt(v2::DOUBLE) + 0.5)::HUGEINT AS s2 FROM b_v
), b AS (
  SELECT action, n::BIGINT AS n, m6 / 1000000.0 AS mean, v2 / 100.0 AS variance, s2 / 100.0 AS sigma,
         sign(m6 - 3 * s2 * 10000) * ((2 * abs(m6 - 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS lo,
         sign(m6 + 3 * s2 * 10000) * ((2 * abs(m6 + 3 * s2 * 10000) + 10000) // 20000) / 100.0 AS hi
  FROM b_s
)
SELECT src.action, src.request_date, src.diffday, src.customer_id, src.tag_level4_id, src.score FROM src JOIN b USING (action) WHERE b.lo < score AND score < b.hi

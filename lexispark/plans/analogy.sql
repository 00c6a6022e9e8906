-- Best word for v2 - v1 + v3 other than the three inputs.
WITH v AS (
  SELECT word, CAST(vector AS DOUBLE[]) AS vec,
         sqrt(list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) AS n
  FROM model_vectors
), t AS (
  SELECT q.query_id, q.word1, q.word2, q.word3,
         list_transform(range(1, len(a.vec) + 1), lambda i: b.vec[i] - a.vec[i] + c.vec[i]) AS target
  FROM query_triples q
  JOIN v a ON a.word = q.word1 JOIN v b ON b.word = q.word2 JOIN v c ON c.word = q.word3
), tn AS (
  SELECT *, sqrt(list_dot_product(target, target)) AS tnorm FROM t
), s AS (
  SELECT t.query_id, t.word1, t.word2, t.word3, c.word,
         CASE WHEN t.tnorm = 0 OR c.n = 0 THEN 0.0 ELSE list_dot_product(t.target, c.vec) / (t.tnorm * c.n) END AS similarity
  FROM tn t CROSS JOIN v c
  WHERE c.word NOT IN (t.word1, t.word2, t.word3)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, word) AS rn FROM s
)
SELECT query_id, word1, word2, word3, word, similarity FROM r WHERE rn <= 1

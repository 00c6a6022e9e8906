-- Ten nearest words by cosine to each known query word's vector, nothing excluded.
WITH v AS (
  SELECT word, CAST(vector AS DOUBLE[]) AS vec,
         sqrt(list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) AS n
  FROM model_vectors
), s AS (
  SELECT q.query_id, c.word,
         CASE WHEN a.n = 0 OR c.n = 0 THEN 0.0 ELSE list_dot_product(a.vec, c.vec) / (a.n * c.n) END AS similarity
  FROM query_words q JOIN v a ON a.word = q.word CROSS JOIN v c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, word) AS rn FROM s
)
SELECT query_id, CAST(rn AS INTEGER) AS rank, word, similarity FROM r WHERE rn <= 10

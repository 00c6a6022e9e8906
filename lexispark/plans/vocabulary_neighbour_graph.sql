-- Ten nearest other words of every word by cosine.
WITH v AS (
  SELECT word, CAST(vector AS DOUBLE[]) AS vec,
         sqrt(list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) AS n
  FROM model_vectors
), s AS (
  SELECT a.word, c.word AS neighbour,
         CASE WHEN a.n = 0 OR c.n = 0 THEN 0.0 ELSE list_dot_product(a.vec, c.vec) / (a.n * c.n) END AS similarity
  FROM v a JOIN v c ON c.word <> a.word
), r AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(similarity, 6) DESC, neighbour) AS rn FROM s
)
SELECT word, CAST(rn AS INTEGER) AS rank, neighbour, similarity FROM r WHERE rn <= 10

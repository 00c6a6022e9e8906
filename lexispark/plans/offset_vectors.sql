-- v1 - v2 + v3 in double for each triple whose words are known.
WITH t AS (
  SELECT q.query_id, CAST(a.vector AS DOUBLE[]) AS x, CAST(b.vector AS DOUBLE[]) AS y, CAST(c.vector AS DOUBLE[]) AS z
  FROM query_triples q
  JOIN model_vectors a ON a.word = q.word1
  JOIN model_vectors b ON b.word = q.word2
  JOIN model_vectors c ON c.word = q.word3
)
SELECT query_id, list_transform(range(1, len(x) + 1), lambda i: x[i] - y[i] + z[i]) AS "offset" FROM t

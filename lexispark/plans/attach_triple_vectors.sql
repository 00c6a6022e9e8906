-- Triples whose three words are known, with the three vectors.
SELECT t.query_id, t.word1, t.word2, t.word3, a.vector AS vec1, b.vector AS vec2, c.vector AS vec3
FROM query_triples t
JOIN model_vectors a ON a.word = t.word1
JOIN model_vectors b ON b.word = t.word2
JOIN model_vectors c ON c.word = t.word3

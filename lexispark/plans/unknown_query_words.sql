-- Query words that are null or equal no word of the table.
SELECT q.query_id, q.word
FROM query_words q
WHERE q.word IS NULL OR NOT EXISTS (SELECT 1 FROM model_vectors v WHERE v.word = q.word)

-- Word count, least and greatest vector length, all-zero vectors, presence of the empty word.
SELECT count(*) AS words,
       CAST(min(len(vector)) AS INTEGER) AS min_dimension,
       CAST(max(len(vector)) AS INTEGER) AS max_dimension,
       count(*) FILTER (WHERE list_bool_and(list_transform(vector, lambda x: x = 0))) AS zero_vectors,
       coalesce(bool_or(word = ''), false) AS empty_word
FROM model_vectors

-- Mean vector of each line: sum of known token vectors in double over the count of all tokens.
WITH toks AS (
  SELECT line_id,
         list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                     lambda x: x <> '') AS words
  FROM corpus_lines
), occ AS (
  SELECT line_id, unnest(words) AS word FROM toks
), dims AS (
  SELECT o.line_id, d.i, sum(CAST(v.vector[d.i] AS DOUBLE)) AS s
  FROM occ o JOIN model_vectors v ON v.word = o.word, range(1, 101) d(i)
  GROUP BY o.line_id, d.i
), sums AS (
  SELECT line_id, list(s ORDER BY i) AS total FROM dims GROUP BY line_id
)
SELECT t.line_id,
       CASE WHEN s.total IS NULL OR len(t.words) = 0 THEN list_transform(range(100), lambda x: 0.0::DOUBLE)
            ELSE list_transform(s.total, lambda x: x / len(t.words)) END AS embedding
FROM toks t LEFT JOIN sums s ON s.line_id = t.line_id

-- Split at every single separator, keep leading and inner empty tokens, drop trailing ones.
WITH c AS (
  SELECT line_id, lower(regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g')) AS t FROM corpus_lines
), s AS (
  SELECT line_id, t, rtrim(t, ' ' || chr(10)) AS r FROM c
)
SELECT line_id,
       CASE WHEN t = '' THEN ['']
            WHEN r = '' THEN []::VARCHAR[]
            ELSE string_split_regex(r, '[ \n]') END AS words
FROM s

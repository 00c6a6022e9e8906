-- Running token counts equal the batch count over all corpus lines.
WITH t AS (
  SELECT unnest(list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                            lambda x: x <> '')) AS word
  FROM corpus_lines
)
SELECT word, count(*) AS count FROM t GROUP BY word HAVING count(*) >= 1

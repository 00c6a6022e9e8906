-- Distinct tokens with at least 3, 5, 8 and 10 occurrences.
WITH t AS (
  SELECT unnest(list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                            lambda x: x <> '')) AS word
  FROM corpus_lines
), c AS (SELECT word, count(*) AS n FROM t GROUP BY word),
th AS (SELECT unnest([3, 5, 8, 10]) AS min_count)
SELECT CAST(th.min_count AS INTEGER) AS min_count,
       CAST(count(c.word) AS BIGINT) AS vocabulary_size
FROM th LEFT JOIN c ON c.n >= th.min_count
GROUP BY th.min_count

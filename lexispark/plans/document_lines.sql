-- Lines of each write, split at CRLF, CR or LF, every piece kept, 0-based positions.
WITH s AS (
  SELECT write_seq, string_split_regex(text, '\r\n|\r|\n') AS parts FROM doc_writes
)
SELECT write_seq, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS text
FROM s, range(1, len(parts) + 1) r(i)

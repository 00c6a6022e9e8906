-- Every code point other than an ASCII letter, digit, newline or period becomes one space.
SELECT line_id, regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g') AS text
FROM corpus_lines

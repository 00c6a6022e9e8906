-- Clean, lowercase, split at whitespace runs and drop empty strings.
SELECT line_id,
       list_filter(string_split_regex(lower(regexp_replace(text, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                   lambda t: t <> '') AS words
FROM corpus_lines

-- BM25 (k1 = 1.2, b = 0.75) of linked pages for each search phrase; ten best per phrase.
WITH docs AS (
  SELECT page_key,
         list_filter(string_split_regex(lower(regexp_replace(content, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                     lambda x: x <> '') AS words
  FROM link_pages
), stats AS (
  SELECT count(*) AS n, avg(len(words)) AS avgdl FROM docs
), post AS (
  SELECT page_key, word AS token, count(*) AS tf FROM (SELECT page_key, unnest(words) AS word FROM docs) GROUP BY 1, 2
), dfreq AS (
  SELECT token, count(*) AS df FROM post GROUP BY token
), q AS (
  SELECT DISTINCT seed_pos, unnest(list_filter(string_split_regex(lower(regexp_replace(seed, '[^A-Za-z0-9\n.]', ' ', 'g')), '[ \n]+'),
                                  lambda x: x <> '')) AS token
  FROM crawl_seeds WHERE kind = 'search'
), scored AS (
  SELECT q.seed_pos, p.page_key,
         sum(ln(1 + (stats.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * (1.2 + 1)
             / (p.tf + 1.2 * (1 - 0.75 + 0.75 * len(docs.words) / stats.avgdl))) AS score
  FROM q JOIN post p ON p.token = q.token JOIN dfreq d ON d.token = q.token
  JOIN docs ON docs.page_key = p.page_key CROSS JOIN stats
  GROUP BY q.seed_pos, p.page_key
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seed_pos ORDER BY score DESC, page_key) AS rn FROM scored WHERE score > 0
)
SELECT seed_pos, CAST(rn AS INTEGER) AS rank, page_key, score FROM ranked WHERE rn <= 10

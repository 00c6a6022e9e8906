WITH pages AS (
    SELECT page_key, CAST(fetched_at AS DATE) AS day,
           list_filter(string_split(regexp_replace(lower(regexp_replace(content, '[^A-Za-z0-9\n.]', ' ', 'g')), '\s', ' ', 'g'), ' '), lambda t: t <> '') AS words
    FROM link_pages
),
days AS (SELECT DISTINCT day FROM pages),
sizes AS (SELECT d.day, count(*) AS n, avg(len(words)) AS mean FROM days d JOIN pages p ON p.day <= d.day GROUP BY d.day),
postings AS (SELECT page_key, day, len(words) AS length, token, count(*) AS times
             FROM (SELECT page_key, day, words, unnest(words) AS token FROM pages) GROUP BY ALL),
terms AS (
    SELECT DISTINCT seed_pos, token FROM (
        SELECT seed_pos, unnest(string_split(regexp_replace(lower(regexp_replace(seed, '[^A-Za-z0-9\n.]', ' ', 'g')), '\s', ' ', 'g'), ' ')) AS token
        FROM crawl_seeds WHERE kind = 'search') WHERE token <> ''
),
held AS (SELECT d.day, token, count(*) AS df FROM days d JOIN postings p ON p.day <= d.day
         WHERE token IN (SELECT token FROM terms) GROUP BY ALL),
scores AS (
    SELECT h.day, t.seed_pos, p.page_key, p.day AS added,
           sum(ln(1 + (s.n - h.df + 0.5) / (h.df + 0.5)) * p.times * 2.2 / (p.times + 1.2 * (0.25 + 0.75 * p.length / s.mean))) AS score
    FROM terms t JOIN postings p USING (token) JOIN held h ON h.token = t.token AND p.day <= h.day JOIN sizes s ON s.day = h.day
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, seed_pos ORDER BY round(score, 6) DESC, page_key) AS rank FROM scores WHERE score > 0)
SELECT day AS alert_date, seed_pos, rank, page_key, score FROM ranked WHERE rank <= 10 AND added = day

-- Pages reachable from the link seeds with their least link distance; walks are cut at
-- the page count, which no shortest path can exceed, so cycles end.
WITH RECURSIVE walk(page_key, depth) AS (
  SELECT DISTINCT p.page_key, 0
  FROM crawl_seeds s JOIN link_pages p ON p.page_key = s.seed
  WHERE s.kind = 'link'
  UNION
  SELECT t.page_key, w.depth + 1
  FROM walk w
  JOIN (SELECT page_key, unnest(links) AS link FROM link_pages) l ON l.page_key = w.page_key
  JOIN link_pages t ON t.page_key = l.link
  WHERE w.depth < (SELECT count(*) FROM link_pages)
)
SELECT page_key, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY page_key

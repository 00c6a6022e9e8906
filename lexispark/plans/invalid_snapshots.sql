-- Snapshots whose body is not a JSON array of objects, or whose kind is unknown.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, kind, polled_at, body FROM status_snapshots
)
SELECT snapshot_id, app_id, kind, polled_at FROM s
WHERE kind IS NULL OR kind NOT IN ('applications', 'jobs', 'executors')
   OR NOT coalesce(json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false), false)

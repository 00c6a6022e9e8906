-- Per snapshot and run name, the id of the matching application with the largest list position.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, polled_at, body FROM status_snapshots WHERE kind = 'applications'
), v AS (
  SELECT snapshot_id, polled_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","attempts":[{"startTime":"VARCHAR","endTime":"VARCHAR","completed":"BOOLEAN"}]}]') AS apps FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), a AS (
  SELECT snapshot_id, polled_at, i AS pos, apps[i].id AS id, apps[i].name AS name
  FROM v, range(1, len(apps) + 1) r(i)
)
SELECT snapshot_id, name AS app_name, arg_max(id, pos) AS app_id, any_value(polled_at) AS polled_at
FROM a WHERE name IN ('embed-train', 'embed-synonyms', 'embed-relations')
GROUP BY snapshot_id, name

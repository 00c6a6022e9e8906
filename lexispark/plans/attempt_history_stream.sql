-- Every attempt of every distinct valid applications snapshot, ended at poll time when unfinished.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, polled_at, body FROM status_snapshots WHERE kind = 'applications'
), v AS (
  SELECT snapshot_id, polled_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","attempts":[{"startTime":"VARCHAR","endTime":"VARCHAR","completed":"BOOLEAN"}]}]') AS apps FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), a AS (
  SELECT snapshot_id, polled_at, apps[i] AS app FROM v, range(1, len(apps) + 1) r(i)
), t AS (
  SELECT snapshot_id, polled_at, app.id AS app_id, CAST(j - 1 AS INTEGER) AS attempt_id, app.attempts[j] AS att
  FROM a, range(1, len(app.attempts) + 1) r(j)
)
SELECT snapshot_id, app_id, attempt_id, polled_at,
       strptime(replace(att.startTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS start_time,
       CASE WHEN att.completed THEN strptime(replace(att.endTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') ELSE polled_at END AS end_time,
       att.completed AS completed
FROM t

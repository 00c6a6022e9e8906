-- Per run, the executors of its newest valid executors snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, polled_at, body FROM status_snapshots WHERE kind = 'executors'
), v AS (
  SELECT snapshot_id, app_id, polled_at, from_json(body, '[{"id":"VARCHAR","hostPort":"VARCHAR","isActive":"BOOLEAN","memoryUsed":"DOUBLE","failedTasks":"DOUBLE","completedTasks":"DOUBLE","totalDuration":"DOUBLE"}]') AS execs FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), newest AS (
  SELECT app_id, arg_max(struct_pack(polled_at := polled_at, execs := execs), struct_pack(p := polled_at, s := snapshot_id)) AS n
  FROM v GROUP BY app_id
), e AS (
  SELECT app_id, n.polled_at AS polled_at, unnest(n.execs) AS e FROM newest
)
SELECT app_id, e.id AS executor_id, polled_at, e.hostPort AS host_port, e.isActive AS is_active,
       CAST(e.completedTasks AS BIGINT) AS completed_tasks, CAST(e.failedTasks AS BIGINT) AS failed_tasks,
       CAST(e.totalDuration AS BIGINT) AS total_duration, CAST(e.memoryUsed AS BIGINT) AS memory_used
FROM e

-- Per run, executors, active ones, distinct non-driver hosts and task totals at its newest executors snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, polled_at, body FROM status_snapshots WHERE kind = 'executors'
), v AS (
  SELECT snapshot_id, app_id, polled_at, from_json(body, '[{"id":"VARCHAR","hostPort":"VARCHAR","isActive":"BOOLEAN","rddBlocks":"DOUBLE","memoryUsed":"DOUBLE","diskUsed":"DOUBLE","totalCores":"DOUBLE","maxTasks":"DOUBLE","activeTasks":"DOUBLE","failedTasks":"DOUBLE","completedTasks":"DOUBLE","totalTasks":"DOUBLE","totalDuration":"DOUBLE","maxMemory":"DOUBLE"}]') AS execs FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), newest AS (
  SELECT app_id, arg_max(struct_pack(polled_at := polled_at, execs := execs), struct_pack(p := polled_at, s := snapshot_id)) AS n
  FROM v GROUP BY app_id
), e AS (
  SELECT app_id, n.polled_at AS polled_at, unnest(n.execs) AS e FROM newest
), one AS (
  SELECT app_id, n.polled_at AS polled_at FROM newest
)
SELECT one.app_id, one.polled_at,
       count(e.e) AS executors,
       count(e.e) FILTER (WHERE e.e.isActive) AS active_executors,
       count(DISTINCT CASE WHEN e.e.id <> 'driver' THEN regexp_replace(e.e.hostPort, ':[^:]*$', '') END) AS hosts,
       CAST(coalesce(sum(CAST(e.e.totalCores AS BIGINT)), 0) AS BIGINT) AS total_cores,
       CAST(coalesce(sum(CAST(e.e.completedTasks AS BIGINT)), 0) AS BIGINT) AS completed_tasks,
       CAST(coalesce(sum(CAST(e.e.failedTasks AS BIGINT)), 0) AS BIGINT) AS failed_tasks,
       CAST(coalesce(sum(CAST(e.e.totalDuration AS BIGINT)), 0) AS BIGINT) AS total_duration
FROM one LEFT JOIN e ON e.app_id = one.app_id
GROUP BY one.app_id, one.polled_at

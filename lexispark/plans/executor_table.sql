-- One typed row per executor object of every valid executors snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, body FROM status_snapshots WHERE kind = 'executors'
), v AS (
  SELECT snapshot_id, app_id, from_json(body, '[{"id":"VARCHAR","hostPort":"VARCHAR","isActive":"BOOLEAN","rddBlocks":"DOUBLE","memoryUsed":"DOUBLE","diskUsed":"DOUBLE","totalCores":"DOUBLE","maxTasks":"DOUBLE","activeTasks":"DOUBLE","failedTasks":"DOUBLE","completedTasks":"DOUBLE","totalTasks":"DOUBLE","totalDuration":"DOUBLE","maxMemory":"DOUBLE"}]') AS execs FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), e AS (
  SELECT snapshot_id, app_id, unnest(execs) AS e FROM v
)
SELECT snapshot_id, app_id, e.id AS executor_id, e.hostPort AS host_port, e.isActive AS is_active,
       CAST(e.rddBlocks AS BIGINT) AS rdd_blocks, CAST(e.memoryUsed AS BIGINT) AS memory_used,
       CAST(e.diskUsed AS BIGINT) AS disk_used, CAST(e.totalCores AS BIGINT) AS total_cores,
       CAST(e.maxTasks AS BIGINT) AS max_tasks, CAST(e.activeTasks AS BIGINT) AS active_tasks,
       CAST(e.failedTasks AS BIGINT) AS failed_tasks, CAST(e.completedTasks AS BIGINT) AS completed_tasks,
       CAST(e.totalTasks AS BIGINT) AS total_tasks, CAST(e.totalDuration AS BIGINT) AS total_duration,
       CAST(e.maxMemory AS BIGINT) AS max_memory
FROM e

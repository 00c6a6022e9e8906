-- Per run, the jobs of its newest valid jobs snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, polled_at, body FROM status_snapshots WHERE kind = 'jobs'
), v AS (
  SELECT snapshot_id, app_id, polled_at,
         from_json(body, '[{"jobId":"DOUBLE","submissionTime":"VARCHAR","completionTime":"VARCHAR","status":"VARCHAR","numTasks":"DOUBLE","numFailedStages":"DOUBLE"}]') AS jobs
  FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), newest AS (
  SELECT app_id, arg_max(struct_pack(polled_at := polled_at, jobs := jobs), struct_pack(p := polled_at, s := snapshot_id)) AS n
  FROM v GROUP BY app_id
), j AS (
  SELECT app_id, n.polled_at AS polled_at, unnest(n.jobs) AS j FROM newest
)
SELECT app_id, CAST(j.jobId AS BIGINT) AS job_id, polled_at, j.status AS status,
       strptime(replace(j.submissionTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS submission_time,
       strptime(replace(j.completionTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS completion_time,
       CAST(j.numTasks AS BIGINT) AS num_tasks, CAST(j.numFailedStages AS BIGINT) AS num_failed_stages
FROM j

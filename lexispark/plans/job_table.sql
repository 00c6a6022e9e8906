-- One typed row per job object of every valid jobs snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, body FROM status_snapshots WHERE kind = 'jobs'
), v AS (
  SELECT snapshot_id, app_id,
         from_json(body, '[{"jobId":"DOUBLE","submissionTime":"VARCHAR","completionTime":"VARCHAR","status":"VARCHAR","numTasks":"DOUBLE","numActiveStages":"DOUBLE","numCompletedStages":"DOUBLE","numSkippedStages":"DOUBLE","numFailedStages":"DOUBLE"}]') AS jobs
  FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), j AS (
  SELECT snapshot_id, app_id, unnest(jobs) AS j FROM v
)
SELECT snapshot_id, app_id, CAST(j.jobId AS BIGINT) AS job_id,
       strptime(replace(j.submissionTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS submission_time,
       strptime(replace(j.completionTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS completion_time,
       j.status AS status,
       CAST(j.numTasks AS BIGINT) AS num_tasks, CAST(j.numActiveStages AS BIGINT) AS num_active_stages,
       CAST(j.numCompletedStages AS BIGINT) AS num_completed_stages,
       CAST(j.numSkippedStages AS BIGINT) AS num_skipped_stages,
       CAST(j.numFailedStages AS BIGINT) AS num_failed_stages
FROM j

-- Per run, jobs, failed and running jobs and failed stages at its newest valid jobs snapshot.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, app_id, polled_at, body FROM status_snapshots WHERE kind = 'jobs'
), v AS (
  SELECT snapshot_id, app_id, polled_at,
         from_json(body, '[{"status":"VARCHAR","numFailedStages":"DOUBLE"}]') AS jobs
  FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), newest AS (
  SELECT app_id, arg_max(struct_pack(polled_at := polled_at, jobs := jobs), struct_pack(p := polled_at, s := snapshot_id)) AS n
  FROM v GROUP BY app_id
)
SELECT app_id, n.polled_at AS polled_at, CAST(len(n.jobs) AS BIGINT) AS jobs,
       CAST(len(list_filter(n.jobs, lambda j: j.status = 'FAILED')) AS BIGINT) AS failed_jobs,
       CAST(len(list_filter(n.jobs, lambda j: j.status = 'RUNNING')) AS BIGINT) AS running_jobs,
       CAST(coalesce(list_sum(list_transform(n.jobs, lambda j: CAST(j.numFailedStages AS BIGINT))), 0) AS BIGINT) AS failed_stages
FROM newest

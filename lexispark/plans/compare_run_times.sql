-- Completed first-attempt times of training runs by cluster and minimum word count.
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, polled_at, body FROM status_snapshots WHERE kind = 'applications'
), v AS (
  SELECT snapshot_id, polled_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","attempts":[{"startTime":"VARCHAR","endTime":"VARCHAR","completed":"BOOLEAN"}]}]') AS apps FROM s WHERE json_valid(body) AND ltrim(body) LIKE '[%' AND NOT list_contains(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda e: json_type(e) = 'OBJECT'), false)
), a AS (
  SELECT snapshot_id, polled_at, apps[i].id AS listed_id, apps[i].attempts AS attempts
  FROM v, range(1, len(apps) + 1) r(i)
), newest AS (
  SELECT listed_id, arg_max(struct_pack(snapshot_id := snapshot_id, polled_at := polled_at, attempts := attempts),
                            struct_pack(p := polled_at, s := snapshot_id)) AS n
  FROM a GROUP BY listed_id
), runs AS (
  SELECT DISTINCT app_id, app_name, cluster, node_count, corpus_mb, min_word_count FROM run_configs
), att AS (
  SELECT newest.listed_id AS app_id, CAST(j - 1 AS INTEGER) AS attempt_id, n.polled_at AS polled_at, n.attempts[j] AS att
  FROM newest, range(1, len(n.attempts) + 1) r(j)
), timed AS (
  SELECT app_id, attempt_id, att.completed AS completed,
         strptime(replace(att.startTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS start_time,
         CASE WHEN att.completed THEN strptime(replace(att.endTime, 'GMT', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') ELSE polled_at END AS end_time
  FROM att
)
, secs AS (
  SELECT app_id, (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS seconds
  FROM timed WHERE attempt_id = 0 AND completed
)
SELECT r.cluster, r.min_word_count, count(*) AS runs, avg(seconds) AS mean_seconds,
       min(seconds) AS min_seconds, max(seconds) AS max_seconds, avg(r.corpus_mb) AS mean_corpus_mb
FROM runs r JOIN secs s ON s.app_id = r.app_id
WHERE r.app_name = 'embed-train'
GROUP BY r.cluster, r.min_word_count

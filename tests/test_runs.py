"""Status snapshot parsing: validity, times, counters and run durations."""

import datetime as dt
import json


from lexispark.functions.status import parsed_array, status_time
from lexispark.operators import runs


def _snap(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, app_id string, polled_at timestamp, kind string, body string")


def test_status_time_and_unfinished_attempt_duration(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    body = json.dumps([{"id": "app-1", "name": "embed-train", "attempts": [
        {"startTime": "2024-01-01T00:00:00.250GMT", "endTime": "1969-12-31T23:59:59.999GMT",
         "sparkUser": "u", "completed": False}]}])
    polled = dt.datetime(2024, 1, 1, 0, 1, 0, 750000)
    got = runs.attempt_table(_snap(spark, [(1, "app-1", polled, "applications", body)])).first()
    assert got.duration_seconds == 60.5
    assert got.end_time == polled


def test_invalid_bodies_are_skipped_and_quarantined(spark):
    good = json.dumps([{"jobId": 1, "status": "RUNNING", "numTasks": 4.0, "submissionTime": "2026-01-05T13:34:36.529GMT"}])
    rows = [
        (1, "a", dt.datetime(2026, 1, 5), "jobs", good),
        (2, "a", dt.datetime(2026, 1, 5), "jobs", good[:20]),
        (3, "a", dt.datetime(2026, 1, 5), "jobs", "[1, 2]"),
        (4, "a", dt.datetime(2026, 1, 5), "other", "[]"),
        (1, "a", dt.datetime(2026, 1, 5), "jobs", good),
    ]
    snaps = _snap(spark, rows)
    jobs = runs.job_table(snaps).collect()
    assert [(j.snapshot_id, j.job_id, j.num_tasks, j.completion_time) for j in jobs] == [(1, 1, 4, None)]
    assert jobs[0].submission_time == dt.datetime(2026, 1, 5, 13, 34, 36, 529000)
    assert sorted(r.snapshot_id for r in runs.invalid_snapshots(snaps).collect()) == [2, 3, 4]


def test_latest_snapshot_wins_even_when_it_arrives_first(spark):
    older = json.dumps([{"id": "1", "hostPort": "h1:1", "isActive": True, "totalCores": 2}])
    newer = json.dumps([{"id": "driver", "hostPort": "h0:9", "isActive": True, "totalCores": 0},
                        {"id": "1", "hostPort": "h1:1", "isActive": False, "totalCores": 4.0},
                        {"id": "2", "hostPort": "h1:2", "isActive": True, "totalCores": 4}])
    snaps = _snap(spark, [
        (9, "app", dt.datetime(2026, 1, 6), "executors", newer),
        (10, "app", dt.datetime(2026, 1, 5), "executors", older),
    ])
    r = runs.usage_summary(snaps).first()
    assert (r.executors, r.active_executors, r.hosts, r.total_cores) == (3, 2, 1, 8)


def test_find_applications_takes_last_match(spark):
    body = json.dumps([{"id": "x1", "name": "embed-train", "attempts": []},
                       {"id": "x2", "name": "embed-synonyms", "attempts": []},
                       {"id": "x3", "name": "embed-train", "attempts": []},
                       {"id": "x4", "name": "Embed-Train", "attempts": []}])
    snaps = _snap(spark, [(1, "x1", dt.datetime(2026, 1, 5), "applications", body)])
    got = {r.app_name: r.app_id for r in runs.find_applications(snaps).collect()}
    assert got == {"embed-train": "x3", "embed-synonyms": "x2"}
    first = {r.app_name: r.app_id for r in runs.find_applications(snaps, pick="first").collect()}
    assert first["embed-train"] == "x1"


def test_parsed_array_rejects_non_arrays(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("[]",), ('[{"a": 1}]',), ("[{",)], "body string")
    got = [r.p is not None for r in df.select(parsed_array("body", "array<map<string,string>>").alias("p")).collect()]
    assert got == [False, True, True, False]
    t = spark.createDataFrame([("2026-01-05T13:34:36.529GMT",), ("bad",)], "t string")
    assert [r.x for r in t.select(status_time("t").alias("x")).collect()] == [dt.datetime(2026, 1, 5, 13, 34, 36, 529000), None]

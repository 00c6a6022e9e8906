"""Run analytics over archived status snapshots of a cluster's monitoring service.

A snapshot row is ``snapshot_id, app_id, polled_at, kind, body`` where ``body``
is the JSON array the service returned for ``applications``, ``jobs`` or
``executors``. Snapshots can arrive late, twice, or cut off; rows with equal
``snapshot_id`` are identical copies and count once, and a body that is not a
JSON array of objects is skipped (see :func:`invalid_snapshots`).

Every "latest snapshot per run" choice is a ``max_by`` keyed on
``(polled_at, snapshot_id)``: it aggregates partially on each partition, so a
run polled millions of times costs one buffered row per partition, and a late
file never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.status import counter, parsed_array, seconds_between, status_time

KINDS = ("applications", "jobs", "executors")
RUN_NAMES = ("embed-train", "embed-synonyms", "embed-relations")

ATTEMPT = "struct<startTime:string,endTime:string,sparkUser:string,completed:boolean>"
APPLICATIONS = f"array<struct<id:string,name:string,attempts:array<{ATTEMPT}>>>"
JOBS = (
    "array<struct<jobId:double,name:string,submissionTime:string,completionTime:string,"
    "status:string,numTasks:double,numActiveStages:double,numCompletedStages:double,"
    "numSkippedStages:double,numFailedStages:double>>"
)
EXECUTOR_COUNTERS = (
    ("rddBlocks", "rdd_blocks"),
    ("memoryUsed", "memory_used"),
    ("diskUsed", "disk_used"),
    ("totalCores", "total_cores"),
    ("maxTasks", "max_tasks"),
    ("activeTasks", "active_tasks"),
    ("failedTasks", "failed_tasks"),
    ("completedTasks", "completed_tasks"),
    ("totalTasks", "total_tasks"),
    ("totalDuration", "total_duration"),
    ("maxMemory", "max_memory"),
)
EXECUTORS = (
    "array<struct<id:string,hostPort:string,isActive:boolean,"
    + ",".join(f"{name}:double" for name, _ in EXECUTOR_COUNTERS)
    + ">>"
)
SCHEMAS = {"applications": APPLICATIONS, "jobs": JOBS, "executors": EXECUTORS}
JOB_COUNTERS = (
    ("numTasks", "num_tasks"),
    ("numActiveStages", "num_active_stages"),
    ("numCompletedStages", "num_completed_stages"),
    ("numSkippedStages", "num_skipped_stages"),
    ("numFailedStages", "num_failed_stages"),
)


def _newest():
    return F.struct("polled_at", "snapshot_id")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id; repeated deliveries are identical copies.

    Because copies are identical, a plain ``distinct`` over the snapshot columns
    removes them; it runs as a hash aggregation with a partial step before the
    shuffle, where keeping one row per id would need a sort of all rows.
    """
    return snapshots.select("snapshot_id", "app_id", "polled_at", "kind", "body").distinct()


def parsed(snapshots: DataFrame, kind: str, dedupe: bool = True) -> DataFrame:
    """Valid snapshots of ``kind`` with their body parsed into ``items``."""
    rows = snapshots.where(F.col("kind") == kind)
    if dedupe:
        rows = distinct_snapshots(rows)
    return rows.withColumn("items", parsed_array("body", SCHEMAS[kind])).where(
        F.col("items").isNotNull()
    )


def invalid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots to quarantine: unknown kind, or a body that is not a JSON array of objects."""
    rows = distinct_snapshots(snapshots)
    generic = parsed_array("body", "array<map<string,string>>")
    return rows.where(~F.col("kind").isin(*KINDS) | F.col("kind").isNull() | generic.isNull()).select(
        "snapshot_id", "app_id", "kind", "polled_at"
    )


def listed_applications(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per application listed in a valid applications snapshot.

    ``snapshot_id, polled_at, position, listed_id, name, attempts``.
    """
    apps = parsed(snapshots, "applications", dedupe)
    return apps.select(
        "snapshot_id", "polled_at", F.posexplode("items").alias("position", "app")
    ).select(
        "snapshot_id", "polled_at", "position",
        F.col("app.id").alias("listed_id"), F.col("app.name").alias("name"),
        F.col("app.attempts").alias("attempts"),
    )


def find_applications(snapshots: DataFrame, names=RUN_NAMES, pick: str = "last") -> DataFrame:
    """Application id per snapshot and run name, matching names exactly.

    ``pick='last'`` takes the match with the largest list position and
    ``'first'`` the smallest.
    """
    chooser = {"last": F.max_by, "first": F.min_by}[pick]
    listed = listed_applications(snapshots).where(F.col("name").isin(*names))
    return listed.groupBy("snapshot_id", F.col("name").alias("app_name")).agg(
        chooser("listed_id", "position").alias("app_id"),
        F.first("polled_at").alias("polled_at"),
    ).select("snapshot_id", "app_name", "app_id", "polled_at")


def _attempt_rows(listed: DataFrame) -> DataFrame:
    rows = listed.select(
        "*", F.posexplode("attempts").alias("attempt_id", "attempt")
    )
    start = status_time(F.col("attempt.startTime"))
    completed = F.col("attempt.completed")
    end = F.when(completed, status_time(F.col("attempt.endTime"))).otherwise(F.col("polled_at"))
    return rows.select(
        "*",
        start.alias("start_time"),
        end.alias("end_time"),
        completed.alias("completed"),
    ).withColumn("duration_seconds", seconds_between("start_time", "end_time")).withColumn(
        "attempt_id", F.col("attempt_id").cast("int")
    )


def attempt_table(snapshots: DataFrame) -> DataFrame:
    """One row per application attempt in every valid applications snapshot.

    An unfinished attempt ends at the snapshot's poll time.
    """
    return _attempt_rows(listed_applications(snapshots)).select(
        "snapshot_id", F.col("listed_id").alias("app_id"), "attempt_id", "start_time",
        "end_time", "completed", "duration_seconds",
    )


def job_table(snapshots: DataFrame, with_poll_time: bool = False) -> DataFrame:
    """One typed row per job object; a running job has a null completion time."""
    jobs = parsed(snapshots, "jobs").select(
        "snapshot_id", "app_id", "polled_at", F.explode("items").alias("j")
    )
    cols = [
        "snapshot_id", "app_id",
        counter(F.col("j.jobId")).alias("job_id"),
        status_time(F.col("j.submissionTime")).alias("submission_time"),
        status_time(F.col("j.completionTime")).alias("completion_time"),
        F.col("j.status").alias("status"),
        *[counter(F.col(f"j.{src}")).alias(dst) for src, dst in JOB_COUNTERS],
    ]
    if with_poll_time:
        cols.append("polled_at")
    return jobs.select(*cols)


def executor_table(snapshots: DataFrame, with_poll_time: bool = False) -> DataFrame:
    """One typed row per executor object, the driver and dead executors included."""
    execs = parsed(snapshots, "executors").select(
        "snapshot_id", "app_id", "polled_at", F.explode("items").alias("e")
    )
    cols = [
        "snapshot_id", "app_id",
        F.col("e.id").alias("executor_id"),
        F.col("e.hostPort").alias("host_port"),
        F.col("e.isActive").alias("is_active"),
        *[counter(F.col(f"e.{src}")).alias(dst) for src, dst in EXECUTOR_COUNTERS],
    ]
    if with_poll_time:
        cols.append("polled_at")
    return execs.select(*cols)


def latest_of_kind(snapshots: DataFrame, kind: str) -> DataFrame:
    """Per row app_id, its newest valid snapshot of ``kind``: ``app_id, snapshot_id, polled_at, items``."""
    rows = parsed(snapshots, kind)
    newest = rows.groupBy("app_id").agg(
        F.max_by(F.struct("snapshot_id", "polled_at", "items"), _newest()).alias("s")
    )
    return newest.select("app_id", "s.snapshot_id", "s.polled_at", "s.items")


def latest_listing(snapshots: DataFrame, app_ids: DataFrame) -> DataFrame:
    """For each id in ``app_ids.app_id``, the newest applications snapshot listing it.

    Any snapshot row may list the application, not only rows polled for it.
    Returns ``app_id, snapshot_id, polled_at, attempts``.
    """
    wanted = app_ids.select(F.col("app_id").alias("listed_id")).distinct()
    listed = listed_applications(snapshots).join(wanted, "listed_id", "left_semi")
    newest = listed.groupBy("listed_id").agg(
        F.max_by(F.struct("snapshot_id", "polled_at", "attempts"), _newest()).alias("s")
    )
    return newest.select(
        F.col("listed_id").alias("app_id"), "s.snapshot_id", "s.polled_at", "s.attempts"
    )


def distinct_runs(run_configs: DataFrame) -> DataFrame:
    """Run configurations recorded twice are identical rows; keep one per app_id."""
    return run_configs.dropDuplicates(["app_id"])


def run_attempts(run_configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attempts of each recorded run from the newest snapshot listing it, with its name."""
    runs = distinct_runs(run_configs).select("app_id", "app_name")
    newest = latest_listing(snapshots, runs)
    attempts = _attempt_rows(newest.withColumnRenamed("app_id", "listed_id"))
    return attempts.join(runs, attempts["listed_id"] == runs["app_id"]).select(
        "app_id", "app_name", "attempt_id", "start_time", "end_time", "completed",
        "duration_seconds", "snapshot_id", "polled_at",
    )


def run_durations(run_configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Application time of every recorded run from its first attempt, with its configuration.

    Runs never listed keep null ``completed`` and ``app_seconds``.
    """
    runs = distinct_runs(run_configs)
    first = run_attempts(runs, snapshots).where(F.col("attempt_id") == 0).select(
        "app_id", "completed", F.col("duration_seconds").alias("app_seconds")
    )
    return runs.join(first, "app_id", "left").select(
        "app_id", "app_name", "cluster", "node_count", "corpus_mb", "min_word_count",
        "completed", "app_seconds",
    )


def compare_runs(run_configs: DataFrame, snapshots: DataFrame, app_name: str = "embed-train",
                 by=("cluster", "min_word_count")) -> DataFrame:
    """Completed application times of one run name, compared across groups of runs."""
    runs = distinct_runs(run_configs).where(F.col("app_name") == app_name)
    first = (
        run_attempts(runs, snapshots)
        .where((F.col("attempt_id") == 0) & F.col("completed"))
        .select("app_id", F.col("duration_seconds").alias("seconds"))
    )
    return (
        runs.join(first, "app_id")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.avg("corpus_mb").alias("mean_corpus_mb"),
        )
    )


def failure_summary(snapshots: DataFrame) -> DataFrame:
    """Per run, jobs and stages failed or running at its newest valid jobs snapshot."""
    newest = latest_of_kind(snapshots, "jobs")
    return newest.select(
        "app_id",
        "polled_at",
        F.size("items").cast("bigint").alias("jobs"),
        F.size(F.filter("items", lambda j: j["status"] == "FAILED")).cast("bigint").alias("failed_jobs"),
        F.size(F.filter("items", lambda j: j["status"] == "RUNNING")).cast("bigint").alias("running_jobs"),
        F.aggregate(
            "items", F.lit(0).cast("bigint"),
            lambda acc, j: acc + F.coalesce(counter(j["numFailedStages"]), F.lit(0).cast("bigint")),
        ).alias("failed_stages"),
    )


def usage_summary(snapshots: DataFrame) -> DataFrame:
    """Per run, executors, hosts and task totals at its newest valid executors snapshot."""
    newest = latest_of_kind(snapshots, "executors")
    rows = newest.select("app_id", "polled_at", F.explode_outer("items").alias("e"))
    host = F.when(
        F.col("e.id") != "driver",
        F.regexp_replace(F.col("e.hostPort"), ":[^:]*$", ""),
    )
    return rows.groupBy("app_id", "polled_at").agg(
        F.count("e").alias("executors"),
        F.count_if(F.col("e.isActive")).alias("active_executors"),
        F.count_distinct(host).alias("hosts"),
        F.coalesce(F.sum(counter(F.col("e.totalCores"))), F.lit(0)).cast("bigint").alias("total_cores"),
        F.coalesce(F.sum(counter(F.col("e.completedTasks"))), F.lit(0)).cast("bigint").alias("completed_tasks"),
        F.coalesce(F.sum(counter(F.col("e.failedTasks"))), F.lit(0)).cast("bigint").alias("failed_tasks"),
        F.coalesce(F.sum(counter(F.col("e.totalDuration"))), F.lit(0)).cast("bigint").alias("total_duration"),
    )


def completed_jobs(snapshots: DataFrame) -> DataFrame:
    """Each (app_id, job_id) shown with a completion time, from its newest such snapshot."""
    jobs = job_table(snapshots, with_poll_time=True).where(F.col("completion_time").isNotNull())
    newest = jobs.groupBy("app_id", "job_id").agg(
        F.max_by(F.struct("submission_time", "completion_time"), _newest()).alias("j")
    )
    return newest.select(
        "app_id", "job_id", seconds_between("j.submission_time", "j.completion_time").alias("seconds")
    )


def job_duration_quantiles(snapshots: DataFrame, run_configs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile job seconds per application name.

    ``percentile_approx`` keeps a bounded sketch per group, so a name with a
    third of all jobs costs no more memory than any other; rank error is at
    most ``1/accuracy`` of the group size.
    """
    names = distinct_runs(run_configs).select("app_id", "app_name")
    jobs = completed_jobs(snapshots).join(names, "app_id")
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return jobs.groupBy("app_name").agg(F.count(F.lit(1)).alias("jobs"), q.alias("q")).select(
        "app_name", "jobs",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"), F.col("q")[2].alias("p99_seconds"),
    )


def compare_stacked(run_configs: DataFrame, attempts: DataFrame, by=("cluster", "min_word_count")) -> DataFrame:
    """Compare runs from stacked attempt tables (``run_label, attemptid, start_time, end_time, completed``).

    Each run's attempt 0, when completed, gives its seconds; groups report
    run count, mean, least and greatest seconds and the mean known corpus size.
    """
    first = attempts.where((F.col("attemptid") == 0) & F.col("completed")).select(
        F.col("run_label").alias("app_id"), seconds_between("start_time", "end_time").alias("seconds")
    )
    return (
        distinct_runs(run_configs)
        .join(first, "app_id")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.avg("corpus_mb").alias("mean_corpus_mb"),
        )
    )


def time_breakdown(snapshots: DataFrame) -> DataFrame:
    """Where each run's time went: before its first job, running jobs, or idle.

    A run's jobs are those of its newest jobs snapshot, polled at T; its first attempt
    comes from the newest listing. The time runs from the attempt's start to T, or to
    its end if that came earlier. Jobs that ran at once count once; one without a
    completion time still ran at T. Runs that started after T are left out. Returns
    ``app_id, total_seconds, startup_seconds, busy_seconds, idle_seconds``.
    """
    jobs = latest_of_kind(snapshots, "jobs").select("app_id", "items", F.unix_micros("polled_at").alias("polled"))
    listed = latest_listing(snapshots, jobs).where(F.size("attempts") > 0)
    first = F.get("attempts", F.lit(0))
    ended = F.when(first["completed"], F.unix_micros(status_time(first["endTime"])))
    attempts = listed.select("app_id", F.unix_micros(status_time(first["startTime"])).alias("start"), ended.alias("ended"))
    windows = (jobs.join(attempts, "app_id").where(F.col("start") <= F.col("polled"))
               .withColumn("end", F.greatest("start", F.least("polled", "ended"))))

    def within(moment):
        return F.least(F.greatest(moment, F.col("start")), F.col("end"))

    spans = F.array_sort(F.transform(
        F.filter("items", lambda j: status_time(j["submissionTime"]).isNotNull()),
        lambda j: F.struct(
            within(F.unix_micros(status_time(j["submissionTime"]))).alias("a"),
            within(F.coalesce(F.unix_micros(status_time(j["completionTime"])), F.col("polled"))).alias("b"))))
    none = F.struct(F.lit(0).cast("bigint").alias("busy"), F.lit(0).cast("bigint").alias("reached"))
    busy = F.aggregate("spans", none, lambda done, x: F.struct(
        (done["busy"] + F.greatest(x["b"] - F.greatest(x["a"], done["reached"]), F.lit(0))).alias("busy"),
        F.greatest(done["reached"], x["b"]).alias("reached")))["busy"]
    total, startup = F.col("end") - F.col("start"), F.coalesce(F.get("spans", F.lit(0))["a"], F.col("end")) - F.col("start")
    parts = windows.withColumn("spans", spans).select(
        "app_id", total.alias("total"), startup.alias("startup"), busy.alias("busy"))
    micros = {"total": F.col("total"), "startup": F.col("startup"), "busy": F.col("busy"),
              "idle": F.col("total") - F.col("startup") - F.col("busy")}
    return parts.select("app_id", *[(x / F.lit(1_000_000.0)).alias(f"{name}_seconds") for name, x in micros.items()])

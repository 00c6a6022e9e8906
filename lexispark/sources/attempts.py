"""Write-once folders for work that may be repeated after a restart.

A step that can run again (a micro-batch replayed after a failure, a crawl level
resumed) writes each try to its own ``attempt=<id>`` sub-folder and never
overwrites or removes an earlier one. Readers take one complete attempt: all
complete attempts of a step hold the same rows, because the step's input is
fixed by its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder``."""
    return f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt (by name) under ``folder``, or None."""
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(root)
        if s.isDirectory() and s.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    return f"{folder.rstrip('/')}/{names[0]}" if names else None


def numbered_steps(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Complete attempts of the steps ``<prefix>=<n>`` under ``folder``: ``{n: attempt path}``."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            attempt = complete_attempt(spark, f"{folder.rstrip('/')}/{name}")
            if attempt is not None:
                out[n] = attempt
    return out


def complete_version(spark: SparkSession, folder: str) -> None:
    """Mark a version as whole, once everything in it is written."""
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False).close()


def next_version(spark: SparkSession, folder: str) -> str:
    """A new folder for results that take the place of those of all earlier runs."""
    return new_attempt(f"{folder.rstrip('/')}/version={max(numbered_steps(spark, folder, 'version'), default=0) + 1}")


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The results that count: the newest version that was written completely."""
    versions = numbered_steps(spark, folder, "version")
    return versions[max(versions)] if versions else None

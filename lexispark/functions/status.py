"""Column expressions for monitoring-service JSON: times, counters and validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_time(text) -> Column:
    """Parse a status time such as ``2026-01-05T13:34:36.529GMT`` (UTC) to a timestamp.

    The zone suffix is rewritten to ``Z`` so the result does not depend on the
    session time zone. Unreadable text gives null.
    """
    iso = F.regexp_replace(_col(text), "GMT$", "Z")
    return F.try_to_timestamp(iso)


def counter(value) -> Column:
    """Counters arrive as integers or floats such as ``4.0``; parse as double, keep as bigint.

    A value outside the bigint range becomes null instead of failing the job.
    """
    return _col(value).try_cast("double").try_cast("bigint")


def seconds_between(start, end) -> Column:
    """End minus start in seconds, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def parsed_array(body, schema: str) -> Column:
    """Parse a JSON array of objects; null when the body is not such an array.

    A body counts only if it is a complete JSON array with nothing behind it
    (cut-off bodies fail to parse) and none of its elements is something other
    than an object. It is parsed as the field of an object, because text behind
    a finished array would otherwise go unnoticed.
    """
    wrapped = F.concat(F.lit('{"items":'), _col(body), F.lit("}"))
    parsed = F.from_json(wrapped, f"items {schema}", {"allowSingleQuotes": "false"})["items"]
    looks_like_array = F.trim(_col(body)).startswith("[")
    return F.when(
        looks_like_array
        & parsed.isNotNull()
        & F.coalesce(F.json_array_length(_col(body)), F.lit(-1)).eqNullSafe(F.size(parsed))
        & ~F.exists(parsed, lambda x: x.isNull()),
        parsed,
    )

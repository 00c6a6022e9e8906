"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Some jobs have a reference query in SQL beside them (``<job>.sql``) that states
the same result over the tables registered as views; :func:`reference_sql`
returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL text stating what job ``name`` returns, or None when SQL cannot state it."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )

"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``reference_sql(name)`` returns plain SQL over the same tables (registered as
views under their own names) that states what a job returns, written the long
way; the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("lapsekit.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("lapsekit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

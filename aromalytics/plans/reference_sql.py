"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as views.

Each ``sql/<job>.sql`` states independently what the job of that name returns;
the tests run it next to the Spark job on the same files and compare rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in (resources.files(__package__) / "sql").iterdir() if p.name.endswith(".sql"))

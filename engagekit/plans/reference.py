"""Reference SQL of the report tables, for checking the Spark jobs with DuckDB.

Each ``<table>.sql`` beside this module states what a job returns with its
default parameters, over views named after the sources. ``{{parsed_events}}``
expands to the shared CTEs that parse the payload and apply the id rule.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / "parsed_events.sql").read_text().strip()
    return body.replace("{{parsed_events}}", prelude)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "parsed_events")

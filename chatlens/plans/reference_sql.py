"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the result of the job of the same name
over views named after the stored tables. The SQL is an independent
statement of the result used to test the Spark jobs; it is not run by them.
Timestamps are turned into naive UTC values with ``make_timestamp(epoch_us(ts))``
so the SQL does not depend on the DuckDB session's time zone.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files("chatlens.plans").joinpath("sql", f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    folder = resources.files("chatlens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

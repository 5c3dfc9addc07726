"""Batch jobs: FX quotes, sales orders, venue documents and the star-schema warehouse.

``sql/`` holds DuckDB reference SQL stating what several jobs return, used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

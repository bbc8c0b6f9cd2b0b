"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is written independently of the Spark code, with the scheduled
run's parameters inlined. Tests run it over the same tables,
registered as views under their names, and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

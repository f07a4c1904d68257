"""Plain-SQL statements of what some queries return, over tables registered under
their own names. They are written for DuckDB and serve as independent checks
of the Spark jobs in the tests."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

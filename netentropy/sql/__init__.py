"""Independent SQL (DuckDB dialect) stating what many jobs return.

Each file computes one job's result over views named after the stored tables (``packets``,
``captures``, ``monitored_hosts``, ``packet_lines``, ``volume_reports``). The tests run them
with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all SQL files."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )

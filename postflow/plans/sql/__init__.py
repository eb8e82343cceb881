"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file is one query over the stored tables registered as
views under their own names. Timestamps are compared as UTC wall-clock
values.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}

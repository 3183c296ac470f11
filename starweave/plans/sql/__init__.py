"""DuckDB SQL that states what several jobs return, used to test them.

Each file is named for what it computes and runs over the source tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

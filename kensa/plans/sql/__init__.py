"""DuckDB SQL that states what some jobs return, used to test them.

Each file is named for what it computes.  Files named ``current_*`` are the
bodies of common table expressions (the current content of a warehouse table
after its load) that the others reference by name; ``with_current`` puts the
needed ones in front of a query.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_current(body: str, *tables: str) -> str:
    """``WITH <t> AS (<current_t.sql>), ... <body>`` for the named tables;
    ``body`` may continue the WITH list by starting with a comma."""
    ctes = ",\n".join(f"{t} AS (\n{load('current_' + t)}\n)" for t in tables)
    return f"WITH {ctes}\n{body}"

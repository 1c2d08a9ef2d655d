"""SQL statements that state, over the same tables, what some jobs return.

Each ``.sql`` file beside the plan modules is one statement in DuckDB's
dialect over views named after the tables. They are a second, independent
statement of a job's result, used to check the Spark plans.
"""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

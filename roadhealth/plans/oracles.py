"""Expected-result SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` file beside this module states, in DuckDB SQL over the project tables registered as
views under their own names, the rows that the job of the same name returns. The tests run both and
compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to the SQL text of its expected result."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, in DuckDB over the input tables registered as views
under their own names, what the job of that name returns.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("denryu") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


ORACLES: dict[str, str] = _load()

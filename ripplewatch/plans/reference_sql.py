"""DuckDB SQL that states the result of the jobs whose output SQL can state.

Each ``sql/<job>.sql`` file reads the fleet tables as views named after them
(``readings``, ``bench_runs``, ``wear_tests``, ``converters``,
``converter_models``). The tests run the SQL with DuckDB on small tables and
compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files("ripplewatch.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }

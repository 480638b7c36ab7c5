"""DuckDB SQL stating what some jobs return, kept beside the jobs as ``<job>.sql``.

Each file reads the telemetry tables as views of the same names.  The test
suite runs them in DuckDB and compares their rows with the Spark jobs'.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""Reference SQL kept beside the code it describes.

Each ``<query>.sql`` file in the package states, in plain DuckDB SQL over the tables as
views under their own names, what the query of the same name returns. Tests run both and
compare; the SQL is never used to compute results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, from every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

"""Reference SQL (DuckDB dialect) stored beside the jobs, used to test them."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))

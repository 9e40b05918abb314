"""Named jobs over the hospital tables. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what a job returns, with {{other}} includes expanded."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def available_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))

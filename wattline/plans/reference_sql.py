"""Reference SQL for the jobs, kept beside them as plain ``.sql`` files.

Each file states, in DuckDB SQL over the tables registered as views under
their names, what one job returns.  Files may include another file with a
line ``-- include: <name>``: the named file becomes a CTE of that name.  The
SQL is used to test the Spark jobs on small folders.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"^--\s*include:\s*(\w+)\s*$", re.MULTILINE)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    """The complete SQL of ``name`` with its includes expanded into CTEs."""
    text = _raw(name)
    includes = _INCLUDE.findall(text)
    body = "\n".join(
        line for line in _INCLUDE.sub("", text).splitlines() if not line.lstrip().startswith("--")
    ).strip().rstrip(";")
    if not includes:
        return body
    ctes = ",\n".join(f"{inc} AS (\n{load(inc)}\n)" for inc in includes)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"

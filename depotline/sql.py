"""Reference SQL shipped beside the queries it describes.

Each `.sql` file in the package holds statements introduced by a
`-- name: <query>` line. They state what a query returns in plain SQL over
the tables (registered as views under their own names), and the tests run
them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def parse_statements(text: str) -> dict[str, str]:
    out: dict[str, str] = {}
    name = None
    lines: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- name:"):
            if name:
                out[name] = "\n".join(lines).strip().rstrip(";")
            name, lines = line.split(":", 1)[1].strip(), []
        elif name:
            lines.append(line)
    if name:
        out[name] = "\n".join(lines).strip().rstrip(";")
    return out


def reference_sql() -> dict[str, str]:
    """Every named statement of every `.sql` file in the package."""
    out: dict[str, str] = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out.update(parse_statements(path.read_text()))
    return out

"""Reference queries in DuckDB SQL, used to document expected results and validate the Spark code.

Each statement is stored as `<package>/sql/<query name>.sql`. It may reference other such files by name,
and those dependencies are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlQueryRegistry:
    """Named SQL statements loaded from this library and any additional directories."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for root in roots
            for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return the named statement with its dependencies resolved."""
        return self.complete(f"SELECT * FROM {name}")

    def complete(self, query: str) -> str:
        """Prepend a query's dependencies as CTEs, so that it requires only the raw sources."""
        ctes = ",\n".join(
            f"{name} AS (\n{self._texts[name]})"
            for name in dict.fromkeys(self._steps(query))
        )
        return f"WITH {ctes}\nSELECT * FROM ({query})" if ctes else query

    def _steps(self, query: str) -> list[str]:
        dependencies = [
            name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in self
        ]
        return [
            cte_name
            for name in dependencies
            for cte_name in (*self._steps(self._texts[name]), name)
        ]

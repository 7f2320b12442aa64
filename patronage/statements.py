"""Reference SQL that defines each job's expected output under its default settings.

Each statement is stored next to its job as ``sql/<job>.sql``. The statements run on DuckDB against views
named after the input tables and favor clarity over speed. The tests compare every job with its statement.
A ``{{ name }}`` placeholder inlines another statement as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("patronage.plans", "patronage.streaming")
_PLACEHOLDER = re.compile(r"\{\{ (\w+) \}\}")


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statements by job name. Files that start with ``_`` are shared fragments."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }

    def expand(name: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {
        name: expand(name) for name in sorted(templates) if not name.startswith("_")
    }

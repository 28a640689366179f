"""Reference implementations of the jobs in plain single-node SQL (DuckDB dialect).

The statements live in the `sql` directory next to the jobs, one file per job, and the tests compare
each job against its statement. A `$name` placeholder expands to the subquery in `_name.sql`.
"""

import re
from importlib.resources import files

_PACKAGES = ("tillcast.plans", "tillcast.streaming")
_SUBQUERY = re.compile(r"\$([a-z_]+)")


def plain_sql_statements() -> dict[str, str]:
    """Return the expanded SQL statements by job name. They query views named after the input tables."""
    templates = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
        if entry.name.endswith(".sql")
    }

    def expand_subqueries(sql: str) -> str:
        return _SUBQUERY.sub(
            lambda match: "(\n" + expand_subqueries(templates[f"_{match[1]}"]) + ")",
            sql,
        )

    return {
        name: expand_subqueries(templates[name])
        for name in sorted(templates)
        if not name.startswith("_")
    }

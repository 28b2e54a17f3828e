"""Reference DuckDB SQL for each exact query, written for clarity rather than scale.

The statements expect a view for each dataset snapshot. They define the expected query results, and
the tests compare the Spark output against them. A file's first line may start with ``-- uses:`` to list
common table expressions (CTEs) to include from the ``shared`` directory.
"""

from importlib import resources

_FILES = resources.files(__name__)
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FILES.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(query_name: str) -> str:
    """Load the SQL statement for ``query_name``, prepending any shared CTEs it uses."""
    sql = _FILES.joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    cte_names, _, body = sql.removeprefix(_USES_PREFIX).partition("\n")
    ctes = (
        _FILES.joinpath("shared", f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for cte_name in cte_names.split()
    )
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"

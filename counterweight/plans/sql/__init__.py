"""Reference implementations of the queries in plain DuckDB SQL, for validating results on small datasets.

Each file is one ``SELECT`` that follows the definition directly and is not optimised for performance. It may
read the input tables and, by file name, the results of other files.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def names() -> list[str]:
    """Return the sorted names of the reference queries."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def read_statement(name: str) -> str:
    """Read the SQL text of the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text()


def sources(sql_text: str) -> list[str]:
    """Return the reference queries named in the FROM and JOIN clauses of ``sql_text``."""
    query_names = names()
    return [
        source
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_text)
        if source in query_names
    ]


@cache
def build_order(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    dependencies = (
        dependency
        for source in dict.fromkeys(sources(read_statement(name)))
        for dependency in build_order(source)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_standalone_query(name: str) -> str:
    """Build a query for ``name`` that reads only the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{read_statement(cte_name)})"
        for cte_name in build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

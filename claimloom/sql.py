"""Reference SQL for the queries, in DuckDB's dialect.

Each statement lives in the `sql` folder next to the query's code and shares no logic with it, so
the two can be cross-checked. A file declares its dependencies in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL; estimates and model scores do not."""
    return name in _files()


def equivalent_sql(name: str) -> str:
    """Build a self-contained statement over the input tables that returns the query's result."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    upstream
                    for dep in direct_deps
                    for upstream in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}

"""DuckDB SQL reference implementations of the named queries, used by tests to verify results.

Each statement is stored in the ``sql`` directory next to its query. It references source tables by name,
as well as any statements listed in a leading ``-- uses:`` line. Two placeholders are expanded:

- ``{{ a / b, 2 }}`` is the exact quotient, rounded half away from zero to the given number of decimals.
- ``{{ name }}`` inlines another statement, whose table references resolve in the enclosing scope.
"""

import re
from decimal import Decimal
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def build_sql(name: str) -> str:
    """Build a self-contained query for a statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    sql = re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: build_sql(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
    return re.sub(
        r"\{\{ (.+?) / (.+?), (\d) \}\}",
        lambda match: _decimal_division_sql(match[1], match[2], int(match[3])),
        sql,
    )


def _decimal_division_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that integer-divides to one extra digit and rounds, since DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({operand}) * 10000)::HUGEINT" for operand in (numerator, denominator)
    )
    truncated = f"({dividend} * {10 ** (scale + 1)} // nullif({divisor}, 0))::DECIMAL(34,0) * {Decimal(10) ** -(scale + 1)}"
    return f"round({truncated}, {scale})::DECIMAL(38,{scale})"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.+)", _load_sql_files()[name])
    dependencies = header[1].split(", ") if header else []
    return [
        *(
            resolved
            for dependency in dependencies
            for resolved in _resolve_dependencies(dependency)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

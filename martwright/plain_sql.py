"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. The jobs never run them: they specify a result in one
place, without regard to scale, and the tests validate the Spark jobs against them.
"""

from pathlib import Path
from string import Template

_SQL_ROOT = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the library's ``<name>.sql`` file, recursively expanding references to other queries."""
    matches = list(_SQL_ROOT.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise KeyError(f"expected one statement named {name!r}, found {len(matches)}")
    return expand_sql(matches[0].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the library's query of that name."""
    template = Template(sql)
    return template.substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    )

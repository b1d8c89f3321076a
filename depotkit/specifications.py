"""Reference SQL, in the DuckDB dialect, that specifies the expected result of each query.

Each file lives in the `sql` folder of its query's package. The SQL favors clarity over speed, and
the tests compare the Spark jobs against it. `${name}` is a placeholder for another specification.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return name in _files()


def load_specification(name: str) -> str:
    """Load the named SQL specification, inlining its dependencies as subqueries."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{load_specification(dep)})" for dep in template.get_identifiers()}
    )

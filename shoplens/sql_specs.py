"""Reference SQL specifications of the query results, in the DuckDB dialect.

Each spec lives in a `sql` folder next to the code it describes, and the tests compare their results. A spec
references the input tables by name and declares dependencies on other specs in a `-- uses:` line.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_spec(name: str, *extra_dirs: Path) -> str:
    """Return the SQL for the spec `name`, with its dependencies prepended as common table expressions."""
    spec_paths = {
        path.stem: path
        for folder in (PACKAGE_DIR, *extra_dirs)
        for path in folder.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(spec_name: str) -> None:
        sql = spec_paths[spec_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(spec_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""Expected query results, defined independently as DuckDB SQL over the raw tables."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_expected_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load ``<name>.sql``, replacing each ``{{other}}`` with ``other.sql`` from ``SQL_FOLDER`` as a subquery."""
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )

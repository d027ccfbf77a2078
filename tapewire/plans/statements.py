"""DuckDB reference queries that define each job's expected output over views of the landed tables.

Common table expressions (CTEs) used by many queries, such as a symbol's daily bar, are defined
once in ``shared_sql`` and prepended to any query that references them.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared_sql"


def load_job_statements(root: Path = _PLANS_DIR) -> dict[str, str]:
    """Load each job's SQL under ``root``, with shared CTEs prepended, keyed by job name."""
    sql_paths = (
        path for path in sorted(root.rglob("*.sql")) if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: prepend_shared_ctes(path.read_text()) for path in sql_paths}


def prepend_shared_ctes(query: str) -> str:
    shared_ctes = {
        path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_referenced_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_referenced_ctes(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_referenced_ctes(query)
    if not required_ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"

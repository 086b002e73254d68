"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

The statements favour readability over speed, and the tests compare query results against them. `$name` in a file
expands to the file of that name, in parentheses: either another query or a shared fragment in `fragments/`.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def has_statement(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML queries don't, as SQL can't reproduce them."""
    return (_SQL_DIR / f"{query_name}.sql").exists()


def statement(name: str) -> str:
    """Render the named SQL template as a self-contained SELECT that expects a view for each raw table."""
    folder = _SQL_DIR if has_statement(name) else _SQL_DIR / "fragments"
    template = Template((folder / f"{name}.sql").read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {ref: f"({statement(ref)})" for ref in template.get_identifiers()}
    )

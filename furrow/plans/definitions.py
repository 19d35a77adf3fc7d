"""Reference DuckDB queries that define each job's result, stored in the `sql` directory next to the job's code.

The queries are not optimized for scale. They are a concise specification of what each job computes, and
the tests validate job output against them.
"""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries, keyed by job name. Each uses its job's default parameters."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

"""DuckDB reference queries for validating job output on small datasets.

A job's query is stored in ``sql/<job name>.sql`` next to its module. ``{{name}}`` expands to the shared fragment
``courtledger/sql/<name>.sql``, and ``{{name x}}`` also substitutes ``x`` for ``@cell`` in that fragment.
"""

import inspect
import re
from pathlib import Path
from types import ModuleType

from courtledger.catalog import Job

_FRAGMENTS_DIR = Path(__file__).parent / "sql"


def expand_fragments(query: str) -> str:
    """Recursively expand the shared fragment placeholders in a query."""

    def render_fragment(match: re.Match) -> str:
        fragment = (
            (_FRAGMENTS_DIR / f"{match['name']}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )
        return expand_fragments(fragment.replace("@cell", match["cell"]))

    return re.sub(r"\{\{(?P<name>\w+) ?(?P<cell>.*?)\}\}", render_fragment, query)


def load_expected_sql(function: Job) -> str | None:
    """Load a job's reference query, or return None if it has none because SQL cannot express the full result."""
    path = _get_sql_path(function, function.__name__)
    return expand_fragments(path.read_text(encoding="utf-8")) if path.exists() else None


def load_partial_sql(module: ModuleType, name: str) -> str:
    """Load a module's reference query for the exact part of a result, or for the ground truth of an estimate."""
    return expand_fragments(_get_sql_path(module, name).read_text(encoding="utf-8"))


def _get_sql_path(job_or_module: Job | ModuleType, name: str) -> Path:
    return Path(inspect.getfile(job_or_module)).parent / "sql" / f"{name}.sql"

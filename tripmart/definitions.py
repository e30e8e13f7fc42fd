"""Reference DuckDB SQL for each exact query, used to validate the Spark implementation.

The statements are in the ``sql`` directory of each query's package. They prioritize clarity over
speed and read the feed tables by name. A statement can reference another's result as ``{name}``,
or as ``{name before cutoff}`` to evaluate it on the flights and stays received before the cutoff.
"""

import re
from pathlib import Path

from tripmart.sources.feeds import CUTOFF

_PACKAGE_DIR = Path(__file__).parent
_QUERY_REFERENCE_PATTERN = re.compile(
    r"\{(?P<name>[a-z]+(_[a-z]+)+)(?P<earlier> before cutoff)?\}"
)


def get_sql_definition(name: str) -> str:
    """Return self-contained SQL for the named query; raise ``KeyError`` if none is defined."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return with_shared_views(
            _QUERY_REFERENCE_PATTERN.sub(
                _expand_query_reference, path.read_text(encoding="utf-8")
            )
        )
    raise KeyError(name)


def with_shared_views(statement: str) -> str:
    """Prepend the shared views, which define rules common to many queries, to a statement."""
    views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def _expand_query_reference(mention: re.Match) -> str:
    statement = get_sql_definition(mention["name"])
    if not mention["earlier"]:
        return f"({statement})"
    feed_ctes = ", ".join(
        f"{feed} AS (FROM main.{feed} WHERE received_at < '{CUTOFF}')"
        for feed in ("flights_feed", "hotels_feed")
    )
    return f"(WITH {feed_ctes} FROM ({statement}))"

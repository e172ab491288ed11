"""Reference SQL, one file per query, stating in DuckDB's dialect what the query returns.

The statements read the stored tables under their own names (``tweets``,
``keyword_rules``, ``post_annotations``, ``tweet_lines``).  They are
deliberately naive (joins on ``contains``, window numbering) and serve as an
independent statement of each result for tests.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

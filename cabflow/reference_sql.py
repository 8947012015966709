"""Reference SQL for DuckDB that states what the queries return.

Each query's SQL lives in ``cabflow/sql/<name>.sql`` and is written over the
input tables by name.  A first line ``-- needs: a, b`` names shared fragments
(other files in the folder) that become common table expressions in front of
it, so the numbered-raw, valid, deduplicated and processed steps are written
once.  Two placeholders expand: ``{raw_columns}`` and ``{processed_columns}``
list the columns in output order, and ``{r2:name}`` rounds a double column half
up to 2 places on its decimal value, passing NaN and infinities through.
"""

from __future__ import annotations

import re
from importlib import resources

from cabflow.schema import PROCESSED_COLUMNS, RAW_WITH_SOURCE

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)
_R2 = re.compile(r"\{r2:([A-Za-z_][A-Za-z0-9_]*)\}")


def _read(name: str) -> str:
    return resources.files("cabflow.sql").joinpath(f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [x.strip() for x in m.group(1).split(",")] if m else []


def _expand(text: str) -> str:
    text = text.replace("{raw_columns}", ", ".join(RAW_WITH_SOURCE))
    text = text.replace("{processed_columns}", ", ".join(PROCESSED_COLUMNS))
    return _R2.sub(
        lambda m: (
            f"(CASE WHEN isnan({m.group(1)}) OR isinf({m.group(1)}) THEN {m.group(1)} "
            f"ELSE CAST(round(CAST({m.group(1)} AS DECIMAL(38,10)), 2) AS DOUBLE) END)"
        ),
        text,
    )


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return _expand("\n".join(lines)).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``, with its fragments as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(_read(name))
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body(_read(n))}\n)" for n in order)
    # A body that starts its own WITH joins the same list.
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"

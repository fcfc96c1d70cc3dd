"""SQL statements of what each job returns, for checking the jobs with DuckDB.

Each ``<name>.sql`` file beside the jobs states one result in plain SQL over
the raw feed tables (``raw_circuits`` ... ``raw_qualifying``).  A first line
``-- uses: a, b`` pulls in the common table expressions ``a.sql`` and ``b.sql``
(each a ``name AS (...)`` block), so the latest-drop rules are written once.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_EXPR_DIR = _HERE / "expressions"


def _fragment(name: str, seen: list[str]) -> None:
    path = _EXPR_DIR / f"{name}.sql"
    text = path.read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        for dep in (d.strip() for d in first[len("-- uses:"):].split(",")):
            if dep and dep not in seen:
                _fragment(dep, seen)
    if name not in seen:
        seen.append(name)


@cache
def query_sql(name: str) -> str:
    """The full SQL text for job ``name``, with its common expressions prepended."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    used: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        for dep in (d.strip() for d in lines[0][len("-- uses:"):].split(",")):
            if dep:
                _fragment(dep, used)
        lines = lines[1:]
    body = "\n".join(lines).strip().rstrip(";")
    if not used:
        return body
    blocks = []
    for dep in used:
        frag = (_EXPR_DIR / f"{dep}.sql").read_text().splitlines()
        if frag and frag[0].startswith("-- uses:"):
            frag = frag[1:]
        blocks.append("\n".join(frag).strip().rstrip(","))
    prefix = "WITH " + ",\n".join(blocks)
    if body.upper().startswith("WITH "):
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

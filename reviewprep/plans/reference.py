"""Reference SQL (DuckDB dialect) stating what each named query returns, used by the tests to
check the Spark results against an independent engine over the same tables.

Each ``sql/<name>.sql`` file holds one query. A ``-- uses: a, b`` header names shared steps
(other files in the folder) that become common table expressions in front of it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps: building blocks, not queries of their own.
SHARED_STEPS = {
    "part_reviews",
    "merged_rows",
    "prepared_rows",
    "cleaned_rows",
    "part_stats",
    "encoded_rows",
    "review_winners",
    "product_winners",
}


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip()


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name`` with its shared steps inlined."""
    steps: list[str] = []
    _order(name, steps)
    steps.remove(name)
    _, body = _read(name)
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)[1]}\n)" for s in steps)
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS q"
    return f"WITH {ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_STEPS)
    return {n: reference_sql(n) for n in names}

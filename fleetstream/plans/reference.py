"""Reference SQL for DuckDB: independent statements of what queries return.

Each ``<name>.sql`` file in this package computes one query over the raw tables, registered
as views under their table names.  A file may use the relations
``parsed_records`` (every distinct record with its verdict),
``accepted_readings`` and ``rejected`` (the two halves); ``reference_sql``
puts them in front as common table expressions.  Tests compare the Spark
queries with these statements.
"""

from __future__ import annotations

from importlib import resources

BASE_RELATIONS = {
    "parsed_records": None,
    "accepted_readings": "SELECT * EXCLUDE (value, reason) FROM parsed_records WHERE reason IS NULL",
    "rejected": "SELECT \"partition\", \"offset\", record_ts, value, reason FROM parsed_records WHERE reason IS NOT NULL",
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "parsed_records.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``, with the base relations in front."""
    return with_base_relations(_read(name))


def with_base_relations(statement: str) -> str:
    """Put the base relations in front of a statement that uses them."""
    lines = [ln for ln in statement.strip().rstrip(";").splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    ctes = []
    for rel, sql in BASE_RELATIONS.items():
        text = _read(rel) if sql is None else sql
        ctes.append(f"{rel} AS (\n{text.strip().rstrip(';')}\n)")
    if body[:4].upper() == "WITH":
        # The statement's own common table expressions follow the base ones.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body

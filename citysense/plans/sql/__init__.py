"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
input tables registered as views under their names.

A ``{name}`` placeholder stands for the shared CTEs of ``name.sql``:
``{wire}`` (``wire_fields.sql``: ``wire`` with typed message fields and
``facts`` with the enriched rows), ``{digest_facts}`` (the digest's
published readings as observation rows) and ``{feed_instants}`` (feed
observations with parsed instants)."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder, with the shared CTEs in place."""
    text = (_HERE / f"{name}.sql").read_text()
    for shared, file in (("{wire}", "wire_fields.sql"), ("{digest_facts}", "digest_facts.sql"),
                         ("{feed_instants}", "feed_instants.sql")):
        if shared in text:
            text = text.replace(shared, (_HERE / file).read_text().strip())
    return text

"""Small helpers to read input tables as Python rows for expected results."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def topic_rows(tables_dir: str) -> list[dict]:
    return [r for r in rows(tables_dir, "wire_messages") if r["topic"] == "obs-stream"]


def bag(items) -> collections.Counter:
    return collections.Counter(tuple(x) for x in items)


def approx_bag(items, places: int = 9) -> collections.Counter:
    def norm(v):
        return round(v, places) if isinstance(v, float) else v
    return collections.Counter(tuple(norm(v) for v in x) for x in items)

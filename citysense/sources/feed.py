"""The polled sensor feed as a Spark data source, ``sensor_feed``.

The landed pages are read in slices of polling time, one task a slice, and flattened to one row for
each observation. Filters on the page columns and the saved cursor skip whole slices before any
task starts. The same source can be streamed: the polling time of the newest page read is the
stream's offset, so a restarted stream goes on where it stopped.

A slice is a row group of the pages' Parquet files, which pyarrow opens by any path it knows (local,
``hdfs:``, ``s3:``, ``gs:``). Pages must land in the order in which they were polled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D

FORMAT = "sensor_feed"
PAGE_FIELDS = ("page_id", "project", "fetched_at")
OBSERVATION_FIELDS = ("timestamp", "node_vsn", "sensor_path", "value")
FEED_SCHEMA = ("page_id bigint, position int, project string, timestamp string, node_vsn string, "
               "sensor_path string, value string, fetched_at timestamp")
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

#: Filters that can be answered for a whole page.
COMPARISONS = {D.EqualTo: operator.eq, D.GreaterThan: operator.gt, D.GreaterThanOrEqual: operator.ge,
               D.LessThan: operator.lt, D.LessThanOrEqual: operator.le}
#: Pages flattened at once; a page holds 5,000 observations at most.
PAGES_AT_ONCE = 32


class FeedSlice(D.InputPartition):
    """Pages of one row group, and the condition that they must meet."""

    def __init__(self, pages: pads.ParquetFileFragment, condition: pc.Expression | None) -> None:
        self.pages, self.condition = pages, condition


def _slices(path: str, conditions: list[tuple]) -> list[FeedSlice]:
    """Slices that can hold pages meeting all conditions: (comparison, page column, value)."""
    table = pads.dataset(path, format="parquet")
    every = None
    for compare, column, value in conditions:
        if isinstance(value, datetime) and value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        one = compare(pads.field(column), pa.scalar(value, table.schema.field(column).type))
        every = one if every is None else every & one
    return [FeedSlice(group, every) for file in table.get_fragments(every) for group in file.split_by_row_group(every)]


def _observations(pages: pa.RecordBatch) -> pa.RecordBatch:
    data = pages["data"]
    page = pc.list_parent_indices(data).to_numpy()
    position = np.arange(len(page)) - np.searchsorted(page, page) + 1
    of_page = {name: pages[name].take(pa.array(page)) for name in PAGE_FIELDS}
    seen = pc.list_flatten(data)
    columns = {"page_id": of_page["page_id"], "position": pa.array(position, pa.int32()), "project": of_page["project"],
               **{name: pc.struct_field(seen, name) for name in OBSERVATION_FIELDS},
               "fetched_at": of_page["fetched_at"].cast(pa.timestamp("us", "UTC"))}
    return pa.RecordBatch.from_pydict(columns)


def _read(part: FeedSlice) -> Iterator[pa.RecordBatch]:
    for pages in part.pages.to_batches(columns=[*PAGE_FIELDS, "data"], filter=part.condition, batch_size=PAGES_AT_ONCE):
        if pages.num_rows:
            yield _observations(pages)


def _after(options: dict) -> list[tuple]:
    """The condition set by the option ``after``: pages polled later than this ISO time."""
    return [(operator.gt, "fetched_at", datetime.fromisoformat(options["after"]))] if options.get("after") else []


class FeedReader(D.DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path, self.conditions = options["path"], _after(options)

    def partitions(self) -> list[FeedSlice]:
        return _slices(self.path, self.conditions)

    def read(self, partition: FeedSlice) -> Iterator[pa.RecordBatch]:
        return _read(partition)


class FilteringFeedReader(FeedReader):
    """Takes over the filters on page columns; Spark applies the others."""

    def pushFilters(self, filters: list[D.Filter]) -> Iterator[D.Filter]:
        for f in filters:
            if type(f) in COMPARISONS and len(f.attribute) == 1 and f.attribute[0] in PAGE_FIELDS:
                self.conditions.append((COMPARISONS[type(f)], f.attribute[0], f.value))
            else:
                yield f


class FeedStreamReader(D.DataSourceStreamReader):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.first = self.newest = options.get("after") or "1970-01-01T00:00:00+00:00"

    def initialOffset(self) -> dict:
        return {"polled": self.first}

    def latestOffset(self) -> dict:
        for part in _slices(self.path, _after({"after": self.newest})):
            polled = part.pages.to_table(columns=["fetched_at"], filter=part.condition)["fetched_at"]
            if len(polled):
                last = pc.max(polled.cast(pa.timestamp("us", "UTC"))).as_py().isoformat()
                self.newest = max(self.newest, last, key=datetime.fromisoformat)
        return {"polled": self.newest}

    def partitions(self, start: dict, end: dict) -> list[FeedSlice]:
        until = (operator.le, "fetched_at", datetime.fromisoformat(end["polled"]))
        return _slices(self.path, [*_after({"after": start["polled"]}), until])

    def read(self, partition: FeedSlice) -> Iterator[pa.RecordBatch]:
        return _read(partition)


class FeedSource(D.DataSource):
    """Options: ``path`` of the landed pages; ``after``, an ISO time; ``pushdown``, whether the
    session lets Python sources take over filters."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> FeedReader:
        return (FilteringFeedReader if self.options.get("pushdown") == "true" else FeedReader)(self.options)

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(self.options)


def _options(spark: SparkSession, path: str, after: datetime | None) -> dict:
    spark.dataSource.register(FeedSource)
    return {"path": path} | ({"after": after.isoformat()} if after else {})


def read_feed(spark: SparkSession, path: str, after: datetime | None = None) -> DataFrame:
    """Observations of the landed pages, or of those polled later than ``after``."""
    pushdown = str(spark.conf.get(PUSHDOWN_SETTING, "false")).lower()
    return spark.read.format(FORMAT).options(**_options(spark, path, after), pushdown=pushdown).load()


def stream_feed(spark: SparkSession, path: str, after: datetime | None = None) -> DataFrame:
    """The same observations as a stream that goes on with pages as they land."""
    return spark.readStream.format(FORMAT).options(**_options(spark, path, after)).load()

"""The observations table as a list of current folders, so that small files can be merged under
readers and a running stream.

    <table>/data/write=<id>/chunk=<n>/   Parquet files; never changed once written
    <table>/versions/<k>/<n>             version n of the list, a JSON text (k = n // 1000)

Readers take the newest list and read only what it names. A writer first stores its files and
then adds a version; whatever fails before that is not part of the table. Two writers can't add
the same version: the second one reads the new list and tries again. This needs a file system
that renames in one step and not onto an existing file, such as HDFS. The list is short, as it
has one entry for each chunk of a write since the last merge.

Merging never deletes files, so queries that started before it finish undisturbed. Folders that
no recent version names can be removed by a retention job.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.session import path_exists
from citysense.settings import CHUNK_WIDTH, OBSERVATION_COLUMNS
from citysense.sinks.observations import OBSERVATION_SCHEMA, with_chunk

#: Size that merged files are meant to have.
FILE_BYTES = 128 << 20
_GROUP = 1000


@dataclass(frozen=True)
class Listing:
    """One version of the table. `batches` holds the last micro-batch added by each stream."""

    version: int = 0
    folders: tuple[str, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)


class MergeConflict(RuntimeError):
    """Another merge replaced the same files first."""


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """Names in a folder that are numbers."""
    if not path_exists(spark, folder):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]
    return [int(name) for name in names if name.isdigit()]


def read_listing(spark: SparkSession, table: str) -> Listing:
    """The newest version; an empty one before the first write."""
    groups = _numbers(spark, f"{table}/versions")
    if not groups:
        return Listing()
    newest = max(_numbers(spark, f"{table}/versions/{max(groups)}"), default=None)
    if newest is None:  # the group's folder was made, but not its first version
        newest = max(groups) * _GROUP - 1
        if newest < 1:
            return Listing()
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/versions/{newest // _GROUP}/{newest}")
    file = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    stored = json.loads(bytes(file.readAllBytes()))
    file.close()
    return Listing(newest, tuple(stored["folders"]), stored["batches"])


def _add_version(spark: SparkSession, table: str, listing: Listing) -> bool:
    """Store a version unless one with its number exists."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    group = f"{table}/versions/{listing.version // _GROUP}"
    draft, final = hadoop.Path(f"{group}/.{uuid.uuid4().hex}"), hadoop.Path(f"{group}/{listing.version}")
    stored = asdict(listing)
    del stored["version"]
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(json.dumps(stored).encode()))
    out.close()
    overwrite_none = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, overwrite_none)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        draft.getFileSystem(conf).delete(draft, False)
        return False
    return True


def _store(df: DataFrame, table: str) -> list[str]:
    """Write rows with a `chunk` to a new folder and name its chunk folders."""
    name = f"write={uuid.uuid4().hex}"
    df.write.partitionBy("chunk").parquet(f"{table}/data/{name}")
    place = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{table}/data/{name}")
    found = place.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).listStatus(place)
    return sorted(f"{name}/{s.getPath().getName()}" for s in found if s.isDirectory())


def append_listed(facts: DataFrame, table: str, batch: tuple[str, int] | None = None, width: int = CHUNK_WIDTH) -> None:
    """Add observation rows to the table. `batch` names a stream and its micro-batch; one that was
    added before, as after a failure, isn't added again."""
    spark = facts.sparkSession

    def added(listing: Listing) -> bool:
        return listing.batches.get(batch[0], -1) >= batch[1]

    if batch is not None and added(read_listing(spark, table)):
        return
    folders = _store(with_chunk(facts.select(*OBSERVATION_COLUMNS), width), table)
    while True:
        now = read_listing(spark, table)
        if batch is not None and added(now):
            return
        batches = now.batches | ({batch[0]: batch[1]} if batch else {})
        if _add_version(spark, table, Listing(now.version + 1, (*now.folders, *folders), batches)):
            return


def _read(spark: SparkSession, table: str, folders: tuple[str, ...]) -> DataFrame:
    reader = spark.read.schema(f"{OBSERVATION_SCHEMA}, write string, chunk bigint").option("basePath", f"{table}/data")
    if not folders:
        return spark.createDataFrame([], f"{OBSERVATION_SCHEMA}, write string, chunk bigint")
    return reader.parquet(*[f"{table}/data/{folder}" for folder in folders])


def read_listed(spark: SparkSession, table: str) -> DataFrame:
    """The observations of the newest version, with their chunk. Filters on `chunk` skip folders."""
    return _read(spark, table, read_listing(spark, table).folders).drop("write")


def chunk_files(spark: SparkSession, table: str, listing: Listing | None = None) -> DataFrame:
    """Rows, files and bytes of each chunk: chunk, n_rows, n_files, n_bytes."""
    listing = listing or read_listing(spark, table)
    if not listing.folders:
        return spark.createDataFrame([], "chunk bigint, n_rows bigint, n_files bigint, n_bytes bigint")
    stored = _read(spark, table, listing.folders).select("chunk", "_metadata.file_path", "_metadata.file_size")
    files = stored.groupBy("chunk", "file_path").agg(F.count("*").alias("n_rows"), F.first("file_size").alias("size"))
    return files.groupBy("chunk").agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))


def merge_small_files(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite each chunk that has more files than its size calls for, in one step for all.

    Rows added meanwhile stay. Raises MergeConflict, and changes nothing, when another merge
    replaced one of the files first."""
    before = read_listing(spark, table)
    wanted = F.ceil(F.col("n_bytes") / file_bytes)
    # One row for each chunk: the table's time span over the chunk width.
    crowded = chunk_files(spark, table, before).where((F.col("n_files") > wanted) & F.col("chunk").isNotNull()).select("chunk", wanted.alias("parts")).collect()
    if not crowded:
        return
    chunks = {f"chunk={row.chunk}" for row in crowded}
    merged = {f for f in before.folders if f.rpartition("/")[2] in chunks}
    first = [sum(row.parts for row in crowded[:i]) for i in range(len(crowded) + 1)]
    tasks = spark.createDataFrame([(row.chunk, row.parts, at) for row, at in zip(crowded, first)], "chunk bigint, parts bigint, first bigint")
    rows = _read(spark, table, tuple(merged)).drop("write").join(F.broadcast(tasks), "chunk")
    # Each task writes one file. A chunk's rows are dealt evenly to its files, whatever their times.
    task = (F.col("first") + F.monotonically_increasing_id() % F.col("parts")).cast("int")
    folders = _store(rows.repartitionById(first[-1], task).drop("parts", "first").sortWithinPartitions("ts"), table)
    while True:
        now = read_listing(spark, table)
        if not merged <= set(now.folders):
            raise MergeConflict(f"{table} was merged by another job")
        kept = [f for f in now.folders if f not in merged]
        if _add_version(spark, table, replace(now, version=now.version + 1, folders=(*kept, *folders))):
            return

"""An event table whose files can be merged or rewritten while it stays whole, and that every session finds by name.

A store is a folder of named tables. Each write goes to files of its own, partitioned by ``eventDate`` then ``event``:

    <store>/<table>/data/write=<id>/eventDate=<date>/event=<name>/*.parquet
    <store>/<table>/log/       folders added to the table and folders taken out of it
    <store>/<table>/erased/    viewers whose events the table must never hold
    <store>/names/             the tables' names

A write takes effect when its one log file appears, so a job stopped at any point leaves the table as it was, and can
simply run again. Appending may go on while files are merged, but not while viewers are erased: an append that began before
would bring them back. Compact and erase one at a time.

Nothing is deleted here. Folders that a log file took out stay where they are, unread, until whoever runs the storage
removes them: ``replaced_folders`` lists them. To complete an erasure, remove them soon.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlytics.functions.columns import with_event_date
from viewlytics.plans.tables import restore_event, with_event_name

# ``columns`` (only in rows without a folder) is the schema of a write.
_LOG = "write string, eventDate date, event string, folder string, files long, bytes long, removed boolean, columns string"
_PARTITION = ("write", "eventDate", "event")
# A compacted partition's files are about this large, or all in one.
FILE_BYTES = 128 << 20


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # which lets Spark drop joins with it


def merged_schema(one: StructType, other: StructType) -> StructType:
    """All fields of two schemas, at any depth. A field that both have must have the same type or be a struct in both."""
    fields = {f.name: f for f in one.fields}
    out = StructType(list(one.fields))
    for field in other.fields:
        mine = fields.get(field.name)
        if mine is None:
            out.add(field)
        elif isinstance(mine.dataType, StructType) and isinstance(field.dataType, StructType):
            place = out.names.index(field.name)
            merged = StructType().add(field.name, merged_schema(mine.dataType, field.dataType))
            out = StructType([*out.fields[:place], *merged.fields, *out.fields[place + 1:]])
        elif mine.dataType != field.dataType:
            raise TypeError(f"{field.name} is {mine.dataType.simpleString()} here, {field.dataType.simpleString()} there")
    return out


def _written_folders(spark: SparkSession, path: str) -> DataFrame:
    """The partition folders below ``path``, with the number and size of their files; only names are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    parts = F.regexp_extract("path", r"(write=[^/]*/eventDate=[^/]*/event=[^/]*)/[^/]*\z", 1)

    def value(name: str) -> Column:
        raw = F.regexp_extract("folder", rf"{name}=([^/]*)", 1)
        return F.when(raw != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))

    return (
        files.groupBy(parts.alias("folder")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .select(value("write").alias("write"), value("eventDate").cast("date").alias("eventDate"),
                value("event").alias("event"), "folder", "files", "bytes")
    )


def _write(spark: SparkSession, rows: DataFrame, table: str, removed: DataFrame | None = None) -> None:
    """Store ``rows`` and take the folders of ``removed`` out of the table, both or neither."""
    write = uuid.uuid4().hex
    path = f"{table}/data/write={write}"
    rows.write.partitionBy("eventDate", "event").parquet(path)
    schema = spark.createDataFrame([(write, rows.schema.json())], "write string, columns string")
    entries = schema.unionByName(_written_folders(spark, path).withColumn("removed", F.lit(False)), True)
    if removed is not None:
        entries = entries.unionByName(removed.withColumn("removed", F.lit(True)), True)
    names = [part.split(" ")[0] for part in _LOG.split(", ")]
    entries.select(*names).coalesce(1).write.mode("append").parquet(f"{table}/log")


def table_folders(spark: SparkSession, table: str) -> DataFrame:
    """The folders that make up the table at ``table`` now: write, eventDate, event, folder, files, bytes.

    The list is fixed: what others append later is not in it. Reading the table makes Spark list as many folders.
    """
    log = _read(spark, f"{table}/log", _LOG).where("folder IS NOT NULL")
    now = log.where("NOT removed").join(log.where("removed"), "folder", "left_anti")
    return spark.createDataFrame(now.select(*_PARTITION, "folder", "files", "bytes").toArrow())


def replaced_folders(spark: SparkSession, table: str) -> DataFrame:
    """Folders below ``<table>/data`` that the table no longer needs: folder, bytes."""
    return _read(spark, f"{table}/log", _LOG).where("removed").select("folder", "bytes")


def _rows(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    """The stored rows of some folders, with the partition columns and ``storedFile``."""
    written = _read(spark, f"{table}/log", _LOG).where("columns IS NOT NULL").select("columns").distinct().collect()
    schemas = [StructType.fromJson(json.loads(row[0])) for row in written]
    schema = reduce(merged_schema, schemas, StructType()).add("write", "string")
    if not folders:
        return spark.createDataFrame([], schema.add("storedFile", "string"))
    paths = [f"{table}/data/{folder}" for folder in folders]
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).select(
        "*", F.col("_metadata.file_path").alias("storedFile"))


def _folders(found: DataFrame) -> list[str]:
    return sorted(row[0] for row in found.select("folder").distinct().collect())


def read_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The table ``name`` as it is now, with ``eventDate`` and the stored columns."""
    table = f"{store}/{name}"
    return restore_event(_rows(spark, table, _folders(table_folders(spark, table))).drop("write", "storedFile"))


def open_store(spark: SparkSession, store: str) -> list[str]:
    """Make every table of a store available by name in this session; returns the names.

    The session sees each table as it is now. Open the store again to see later writes.
    """
    names = sorted({row[0] for row in _read(spark, f"{store}/names", "name string").distinct().collect()})
    for name in names:
        read_store(spark, store, name).createOrReplaceTempView(name)
    return names


def append(events: DataFrame, store: str, name: str) -> None:
    """Add events to a table, which is created if need be; erased viewers' events are left out.

    Columns that the table lacks are added to it, at any depth; stored events have nulls there.
    """
    spark, table = events.sparkSession, f"{store}/{name}"
    if name not in {row[0] for row in _read(spark, f"{store}/names", "name string").collect()}:
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{store}/names")
    rows = events if "eventDate" in events.columns else with_event_date(events)
    kept = rows.join(erased_viewers(spark, store, name), "userId", "left_anti").select(*rows.columns)
    _write(spark, with_event_name(kept).hint("rebalance", "eventDate", "event"), table)


def compact(spark: SparkSession, store: str, name: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the small files of each partition; returns how many partitions were rewritten.

    A partition is rewritten if it has several files of less than half of ``file_bytes`` on average: into one file, or about
    as many as its size asks for. Others are not read.
    """
    table = f"{store}/{name}"
    folders = table_folders(spark, table)
    key = ["eventDate", "event"]
    small = (
        folders.groupBy(*key).agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
        .where((F.col("files") > 1) & (F.col("bytes") / F.col("files") < file_bytes / 2))
        .select(F.col("eventDate").alias("day"), F.col("event").alias("name"),
                F.ceil(F.col("bytes") / file_bytes).alias("slices"))
    )
    same = F.col("eventDate").eqNullSafe(F.col("day")) & F.col("event").eqNullSafe(F.col("name"))
    merged = folders.join(small, same, "left_semi")
    if not (names := _folders(merged)):
        return 0
    # Equal rows get equal slices, also when a task runs again.
    place = F.pmod(F.xxhash64("userId", "timestamp", "sentAt"), F.col("slices"))
    rows = _rows(spark, table, names).drop("write", "storedFile")
    columns = rows.columns
    sliced = rows.join(small, same).withColumn("slice", place).repartition(*key, "slice")
    _write(spark, sliced.select(*columns), table, merged)
    return small.count()


def erased_viewers(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The viewers that the table must never hold: userId."""
    return _read(spark, f"{store}/{name}/erased", "userId string").distinct()


def erase(viewers: DataFrame, store: str, name: str) -> int:
    """Erase viewers (``userId``) from a table for good; returns how many partition folders were rewritten.

    From now on, appending leaves their events out. Only folders that hold some of them are rewritten. Rows without a
    user stay.
    """
    spark, table = viewers.sparkSession, f"{store}/{name}"
    asked = viewers.select("userId").where("userId IS NOT NULL").distinct()
    asked.join(erased_viewers(spark, store, name), "userId", "left_anti").write.mode("append").parquet(f"{table}/erased")
    gone, folders = erased_viewers(spark, store, name), table_folders(spark, table)
    if folders.isEmpty():
        return 0
    held = (_rows(spark, table, _folders(folders)).select("userId", *_PARTITION).join(gone, "userId", "left_semi")
            .select(*_PARTITION).distinct().alias("held"))
    same = [F.col(f"held.{c}").eqNullSafe(F.col(f"folders.{c}")) for c in _PARTITION]
    touched = folders.alias("folders").join(held, reduce(Column.__and__, same), "left_semi")
    if not (names := _folders(touched)):
        return 0
    rows = _rows(spark, table, names).drop("write", "storedFile")
    kept = rows.join(gone, "userId", "left_anti").select(*rows.columns)
    rewritten = spark.createDataFrame([(n,) for n in names], "folder string")
    _write(spark, kept.hint("rebalance", "eventDate", "event"), table, folders.join(rewritten, "folder", "left_semi"))
    return len(names)


def stored_files(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Rows and data files of each partition: eventDate, event, rows, files."""
    table = f"{store}/{name}"
    rows = _rows(spark, table, _folders(table_folders(spark, table))).select(
        "eventDate", "event", "eventName", "storedFile")
    return restore_event(rows).groupBy("eventDate", "event").agg(
        F.count("*").alias("rows"), F.count_distinct("storedFile").alias("files"))

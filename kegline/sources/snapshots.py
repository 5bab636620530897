"""Bronze snapshots: line-oriented JSON, one folder per snapshot stamp.

Every landing writes ``<root>/landing=<id>/snapshot=<stamp>/`` for each of its
stamps and then names these folders in the table's manifest, all in one step.
Nothing is ever moved or overwritten.  A complete snapshot takes the place of
one that misses pages; any other existing stamp is refused unless the caller
asks to replace it.  Null fields are written as ``null`` so that every field
of the payload survives the round trip.

The manifest also holds the schema of each snapshot, so reading needs no scan
to find it.  Folders ``<root>/snapshot=<stamp>/`` that other tools put there
are read too; only their schema has to be looked for.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from dataclasses import replace as replace_fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.sources import fs
from kegline.sources.manifest import Manifest, Snapshot, change_manifest, read_manifest
from kegline.sources.parquet import unsorted_writes

# Timestamps keep their microseconds in the JSON text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
STAMP_PATTERN = "%Y%m%d%H%M%S"
CORRUPT_COLUMN = "_corrupt_record"


def utc_stamp(now: dt.datetime | None = None) -> str:
    """A snapshot stamp for ``now`` (UTC by default)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime(STAMP_PATTERN)


def landed_snapshots(spark: SparkSession, root: str) -> dict[str, Snapshot]:
    """Every snapshot below ``root`` by its stamp, those of other tools included."""
    found = {name.removeprefix("snapshot="): Snapshot(name, name) for name in fs.list_names(spark, root, dirs_only=True)
             if name.startswith("snapshot=")}
    return found | read_manifest(spark, root).snapshots


def _check(known: dict[str, Snapshot], new: dict[str, Snapshot], replace: bool) -> None:
    taken = [s for s, part in new.items() if s in known and not replace and (known[s].complete or not part.complete)]
    if taken:
        raise FileExistsError(f"snapshots already landed: {sorted(taken)}")


def _find_fields(spark: SparkSession, paths: list[str]) -> list[T.StructField] | None:
    """The fields of JSON files; None if names that differ only in case keep them from being columns."""
    try:
        return [f for f in _read(spark, paths, None, "PERMISSIVE").schema.fields if f.name != CORRUPT_COLUMN] if paths else []
    except AnalysisException as e:
        if e.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return None


def land_snapshots(df: DataFrame, root: str, stamp_column: str = "snapshot", stamps: Iterable[str] | None = None,
                   partial: Collection[str] = (), replace: bool = False, origin: str | None = None,
                   write: Callable[[DataFrame, str], None] | None = None, schema: T.StructType | None = None,
                   shuffle: bool = True) -> list[str]:
    """Land every stamp of ``df[stamp_column]`` as its own snapshot, all together.

    ``stamps`` names the stamps where some may have no rows.  Those in
    ``partial`` miss records and may be replaced by a complete snapshot later;
    with ``replace`` any existing snapshot is.  Otherwise an existing stamp
    fails the landing before anything is written, and the earlier snapshot stays.

    ``origin`` names what the rows are made from: landing from the same origin
    again changes nothing, so a stopped job can simply be started again.
    ``write`` writes JSON lines of its own; their schema is then found by reading them once.

    Rows are brought together by stamp, for few files per snapshot.  Without
    ``shuffle`` every task writes the rows that it reads: large tables are
    then landed without moving, sorting or spilling them.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    stamps = sorted(stamps if stamps is not None else (r[0] for r in df.select(stamp_column).distinct().collect()))
    folder = f"landing={uuid.uuid4().hex}"
    new = {s: Snapshot(f"{folder}/snapshot={s}", origin or folder, s not in partial) for s in stamps}
    known = landed_snapshots(spark, root)
    if stamps and all(s in known and known[s].origin == origin for s in stamps):
        return stamps
    _check(known, new, replace)
    named = df.withColumnRenamed(stamp_column, "snapshot")
    if write is None:
        # Rebalancing by stamp keeps few files per snapshot while splitting a
        # large snapshot over several tasks.
        dealt = named.hint("rebalance", "snapshot") if shuffle else named
        with nullcontext() if shuffle else unsorted_writes(spark):
            (dealt.write.partitionBy("snapshot").option("ignoreNullFields", "false")
             .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{root}/{folder}"))
    else:
        write(named, f"{root}/{folder}")
    filled = {n.removeprefix("snapshot=") for n in fs.list_names(spark, f"{root}/{folder}", dirs_only=True)}
    if write is None:
        fields = [f for f in df.schema.fields if f.name != stamp_column]
    else:
        fields = _find_fields(spark, [f"{root}/{new[s].folder}" for s in sorted(filled)])
    schema = None if fields is None else T.StructType(fields).json()
    new = {s: replace_fields(part, folder=part.folder if s in filled else None, schema=schema) for s, part in new.items()}

    def add(manifest: Manifest) -> Manifest:
        _check(manifest.snapshots, new, replace)
        return Manifest(snapshots=manifest.snapshots | new, tables=manifest.tables)

    change_manifest(spark, root, add)
    return stamps


def land_snapshot(df: DataFrame, root: str, stamp: str | None = None) -> str:
    """Land ``df`` as one snapshot under ``stamp`` (now, UTC, by default); returns the stamp."""
    stamp = stamp or utc_stamp()
    land_snapshots(df.drop("snapshot").withColumn("snapshot", F.lit(stamp)), root, stamps=[stamp])
    return stamp


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (snapshot, value) as text, each value on a line of its own (line breaks inside become spaces)."""
    one_line = F.regexp_replace("value", r"[\r\n]+", " ").alias("value")
    lines.select("snapshot", one_line).hint("rebalance", "snapshot").write.partitionBy("snapshot").text(path)


def land_text(df: DataFrame, root: str, stamp: str | None = None, column: str = "body") -> str:
    """Land raw response bodies as text, one line each."""
    stamp = stamp or utc_stamp()
    lines = df.select(F.lit(stamp).alias("snapshot"), F.col(column).alias("value"))
    land_snapshots(lines, root, stamps=[stamp], write=write_lines)
    return stamp


def snapshot_folders(spark: SparkSession, root: str, stamps: Iterable[str]) -> list[str]:
    """The folders with the rows of landed snapshots; those without rows have none."""
    known = landed_snapshots(spark, root)
    return [f"{root.rstrip('/')}/{known[s].folder}" for s in stamps if known[s].folder]


def stamp_of_file() -> F.Column:
    """The snapshot stamp of the file a row was read from."""
    return F.regexp_extract(F.col("_metadata.file_path"), r".*snapshot=([^/]+)/", 1)


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type that JSON values of both types can be read as."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge_schemas([a, b])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(_common_type(a.elementType, b.elementType))
    if isinstance(a, T.NullType):
        return b
    numbers = [T.LongType(), T.DoubleType()]
    return T.DoubleType() if a in numbers and b in numbers else T.StringType()


def merge_schemas(schemas: Iterable[T.StructType]) -> T.StructType:
    """The union of all fields by name, in the order of their names."""
    found: dict[str, T.DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            found[f.name] = _common_type(found[f.name], f.dataType) if f.name in found else f.dataType
    return T.StructType([T.StructField(name, found[name]) for name in sorted(found)])


def _read(spark: SparkSession, paths: str | list[str], schema: T.StructType | None, mode: str) -> DataFrame:
    reader = spark.read.option("mode", mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        if mode.upper() == "PERMISSIVE" and CORRUPT_COLUMN not in schema.fieldNames():
            # Without a place for it a corrupt record would become a row of nulls.
            schema = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.schema(schema)
    return reader.json(paths)


def scan_snapshots(spark: SparkSession, pattern: str, schema: T.StructType | None = None,
                   mode: str = "FAILFAST", complete_only: bool = False) -> DataFrame:
    """Read every snapshot matching ``pattern`` into one table.

    A pattern ``<root>/snapshot=<glob>`` picks landed snapshots by their
    stamps; any other is a path of JSON files.  Without ``schema`` it is the
    union of all fields by name, taken from the manifest; only files that no
    landing wrote are scanned for it.  A field absent from a file is NULL for
    its rows.  Duplicates are kept.  ``mode`` FAILFAST (default) fails on a
    corrupt file; PERMISSIVE keeps the text of a corrupt record in
    ``_corrupt_record``.  A pattern matching nothing fails.
    """
    if schema is not None:
        schema = T.StructType([f for f in schema.fields if f.name != "snapshot"])
    root, found, glob = pattern.rpartition("/snapshot=")
    parts: list[Snapshot] = []
    if found and "/" not in glob:
        matches = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(glob).matches
        parts = [p for s, p in sorted(landed_snapshots(spark, root).items()) if matches(s) and (p.complete or not complete_only)]
    if not parts:
        df = _read(spark, pattern, schema, mode)
    else:
        paths = [f"{root}/{p.folder}" for p in parts if p.folder]
        if schema is None:
            stored = {p.schema for p in parts if p.schema is not None}
            foreign = [f"{root}/{p.folder}" for p in parts if p.schema is None]
            schema = merge_schemas([*(T.StructType.fromJson(json.loads(s)) for s in sorted(stored)),
                                    *([_read(spark, foreign, None, mode).schema] if foreign else [])])
        if not paths:
            return spark.createDataFrame([], T.StructType([T.StructField("snapshot", T.StringType()), *schema.fields]))
        df = _read(spark, paths, schema, mode)
    return df.select(stamp_of_file().alias("snapshot"), *[c for c in df.columns if c != "snapshot"])

"""Stream sources over table paths, and a table that upserts keep current bucket by bucket.

Rows are dealt to buckets by a hash of their key. An upsert reads and writes only the buckets that its keys fall
into, in a new folder, and then commits by writing which folder now holds each bucket. A stopped upsert
leaves the last commit as it was.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64  # of a new table, unless its first upsert says otherwise


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a parquet table given as a folder of files or a single file.

    The schema is taken from the table as it stands. A single file is read through its
    folder with a file-name filter, since file streams watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


@dataclass
class Commit:
    """The state of a target: which version's folder holds each bucket that has rows."""

    version: int
    buckets: int
    schema: T.StructType
    folders: dict[int, int]


def _folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_status(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def latest_version(spark: SparkSession, target_dir: str) -> int | None:
    """The newest committed version."""
    for name in reversed(_folders(spark, f"{target_dir}/commits")):
        if name.startswith("v=") and "_SUCCESS" in _folders(spark, f"{target_dir}/commits/{name}"):
            return int(name[2:])
    return None


def _read_commit(spark: SparkSession, target_dir: str) -> Commit | None:
    version = latest_version(spark, target_dir)
    if version is None:
        return None
    row = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target_dir}/commits/v={version:012d}").first()
    return Commit(version, row["buckets"], T.StructType.fromJson(json.loads(row["schema"])), row["folders"])


COMMIT_SCHEMA = "buckets int, schema string, folders map<int,bigint>"


def _read_buckets(spark: SparkSession, target_dir: str, commit: Commit, wanted=None) -> DataFrame:
    """The rows of all buckets, or of the wanted ones."""
    paths = [f"{target_dir}/rows/v={v:012d}/_bucket={b}" for b, v in sorted(commit.folders.items()) if wanted is None or b in wanted]
    return spark.read.schema(commit.schema).parquet(*paths) if paths else spark.createDataFrame([], commit.schema)


def read_target(spark: SparkSession, target_dir: str, schema=None) -> DataFrame | None:
    """The current rows of a target; of one never written, none (with ``schema``) or None."""
    commit = _read_commit(spark, target_dir)
    if commit is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return _read_buckets(spark, target_dir, commit)


def upsert_version(updates: DataFrame, target_dir: str, key, order: str | None = None, gone: str | None = None, buckets: int = BUCKETS) -> None:
    """Merge ``updates`` into the target and commit the result as its next version.

    Of two rows with one key (a null key is one, too), the update wins, or with ``order`` the
    row with the smallest value there. An update that wins and whose boolean column ``gone`` is true removes its key; that
    column is not stored. Versions are numbered by the table alone, so streams and batch merges can take
    turns, and merging the same updates again changes no row. A target has one writer at a time. Old versions stay
    for readers that still use them; nothing is deleted here.
    """
    spark = updates.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    last = _read_commit(spark, target_dir)
    if last is None:
        last = Commit(-1, buckets, updates.drop(gone).schema if gone else updates.schema, {})
    bucket = F.pmod(F.xxhash64(*keys), F.lit(last.buckets)).cast("int")
    updates = updates.persist()
    touched = {r[0] for r in updates.select(bucket).distinct().collect()}
    version = last.version + 1
    if touched:
        names = last.schema.names
        old = _read_buckets(spark, target_dir, last, touched).withColumns({"_old": F.lit(1), "_gone": F.lit(False)})
        new = updates.select(*names, F.lit(0).alias("_old"), (F.col(gone) if gone else F.lit(False)).alias("_gone"))
        rank = F.struct(order, "_old") if order else F.col("_old")
        first = old.unionByName(new).groupBy(*keys).agg(F.min_by(F.struct(*names, "_gone"), rank).alias("_row"))
        rows = first.where("not _row._gone").select(*[F.col("_row")[c].alias(c) for c in names]).withColumn("_bucket", bucket)
        rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{target_dir}/rows/v={version:012d}")
    written = {int(n.split("=")[1]) for n in _folders(spark, f"{target_dir}/rows/v={version:012d}") if n.startswith("_bucket=")} if touched else set()
    folders = {b: v for b, v in last.folders.items() if b not in touched} | dict.fromkeys(written, version)
    commit = spark.createDataFrame([(last.buckets, last.schema.json(), folders)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("overwrite").parquet(f"{target_dir}/commits/v={version:012d}")
    updates.unpersist()

"""Table I/O: parquet tables in a folder, headed CSV scans with type inference, CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import READER_NA_TOKENS
from cohortlab.operators.columns import q

SPLITS = ("train", "test")
SOURCE_TABLES = {"clinical": "clinical_intake", "ct": "ct_features", "pet": "pet_features"}

#: partitions of the largest scan that is spread over more
SPREAD_SCANS = 16

INT_RE = r"^\s*[+-]?[0-9]+\s*$"
FLOAT_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the parquet table ``name`` from ``data_dir``.

    A table stored as a few large row groups arrives in fewer partitions than the cluster has
    cores, and every later narrow stage would run on those few tasks. With ``spread`` a small table of
    that kind is spread round-robin, see :func:`spread_partitions`.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a small ``df`` over ``min_partitions`` (default: the default parallelism) partitions if it has fewer.

    A scan of SPREAD_SCANS partitions holds at most that many times ``spark.sql.files.maxPartitionBytes``
    (2 GB by default). Larger ones are returned as they are, so no large table is shuffled for this.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < min(want, SPREAD_SCANS + 1) else df


def check_split(split: str) -> str:
    if split not in SPLITS:
        raise ValueError(f"split must be exactly 'train' or 'test', not {split!r}")
    return split


def load_split(spark: SparkSession, data_dir: str, split: str, split_column: str = "split") -> dict[str, DataFrame]:
    """The rows of one split from each source, without the split column.

    The split filter is pushed into the parquet scan.
    """
    check_split(split)
    out = {}
    for source, table in SOURCE_TABLES.items():
        df = read_table(spark, data_dir, table)
        out[source] = df.filter(F.col(split_column) == F.lit(split)).drop(split_column)
    return out


def infer_text_types(df: DataFrame, tokens=READER_NA_TOKENS) -> list[tuple[str, str, int]]:
    """Type each text column as a headed-file reader would, after missing tokens are removed.

    ``long`` if every remaining cell is an integer, else ``double`` if every one is a
    decimal number, else ``string``; a column with nothing remaining is ``double``.
    Non-text columns keep their type name and count their non-null cells. Returns (column, type, remaining cells),
    computed in one aggregate.
    """
    toks = list(tokens)
    aggs = []
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    for i, c in enumerate(text):
        x = q(c)
        keep = x.isNotNull() & ~x.isin(toks)
        aggs += [
            F.count(F.when(keep, 1)).alias(f"r{i}"),
            F.count(F.when(keep & ~x.rlike(INT_RE), 1)).alias(f"ni{i}"),
            F.count(F.when(keep & ~x.rlike(FLOAT_RE), 1)).alias(f"nf{i}"),
        ]
    others = [f.name for f in df.schema.fields if f.name not in text]
    aggs += [F.count(q(c)).alias(f"o{i}") for i, c in enumerate(others)]
    row = df.agg(*aggs).first()
    out = []
    for f in df.schema.fields:
        if f.name in text:
            i = text.index(f.name)
            r, ni, nf = int(row[f"r{i}"]), int(row[f"ni{i}"]), int(row[f"nf{i}"])
            if r == 0:
                t = "double"
            elif ni == 0:
                t = "long"
            elif nf == 0:
                t = "double"
            else:
                t = "string"
            out.append((f.name, t, r))
        else:
            out.append((f.name, f.dataType.typeName(), int(row[f"o{others.index(f.name)}"])))
    return out


def apply_inferred_types(df: DataFrame, types: list[tuple[str, str, int]], tokens=READER_NA_TOKENS) -> DataFrame:
    """Null the missing tokens and cast each text column to its inferred type."""
    toks = list(tokens)
    sel = []
    kinds = {c: t for c, t, _ in types}
    for f in df.schema.fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            x = F.when(~q(c).isin(toks), q(c))
            t = kinds.get(c, "string")
            if t == "long":
                x = F.trim(x).try_cast("bigint")
            elif t == "double":
                x = F.trim(x).try_cast("double")
            sel.append(x.alias(c))
        else:
            sel.append(q(c))
    return df.select(*sel)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV: all columns as text, missing tokens nulled, types inferred.

    Spark's own ``inferSchema`` turns a numeric column with one ``NA`` into text, so
    inference runs after the tokens are removed. With an explicit ``schema`` the file is
    read as given.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = (
        reader.option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    types = infer_text_types(raw)
    return apply_inferred_types(raw, types)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a headed CSV folder (one file per partition) that rereads to the same values.

    Quotes are escaped by doubling, leading and trailing spaces are kept, and nulls are
    written as empty fields.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )
    return path


def csv_reread(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`csv_sink` back with a known schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )

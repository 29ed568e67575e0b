"""Running array kernels over the Arrow batches of a DataFrame, and resources kept by Python workers."""

from __future__ import annotations

import ctypes
import gc
import os
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import new_work_dir, ship_code


#: Spark's limit on the bytes of one Arrow batch; unset, 10,000 long texts go into one
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, limit: str = "4m") -> None:
    """Limit Arrow batches by bytes, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, limit)


def map_arrow(df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``kernel`` to every Arrow batch of ``df``; it yields the output batches."""
    ship_code()
    bound_batches(df.sparkSession)

    owner = f"{kernel.__module__}.{kernel.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task(owner)
        for batch in batches:
            if batch.num_rows:
                yield from kernel(batch)
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system; workers stay for later tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim is not None:
        trim(0)


def _resources() -> ModuleType:
    """A module of the worker that outlives its tasks."""
    holder = sys.modules.setdefault("_corpus_worker_resources", ModuleType("_corpus_worker_resources"))
    holder.__dict__.setdefault("kept", {})
    return holder


def start_task(owner: str) -> None:
    """Free what this worker kept for tasks of another owner, so that a stage does not carry the memory of earlier ones."""
    holder = _resources()
    if holder.__dict__.get("owner") != owner:
        holder.owner = owner
        if holder.kept:
            holder.kept.clear()
            gc.collect()
            release_memory()


def kept_by_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """``make()``, kept for later tasks of the same Python worker that run the same kernel.

    Kernels reach executors by value, so their module globals start anew with every task; what is
    costly to load (a tokenizer, say) is held in a module object of the worker instead.
    """
    kept = _resources().kept
    if key not in kept:
        kept[key] = make()
    return kept[key]


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``needed`` under names that work columns cannot clash with, and the columns that restore it."""
    names = [c if c in needed else f"_given_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("no tokenizer folder: pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    A lost executor then re-reads files instead of repeating the work before them.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    release_memory()
    return spark.read.schema(df.schema).parquet(path)

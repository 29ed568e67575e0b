"""Session helpers: scratch locations for lineage cuts, streaming checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Where that is unset, the session's
    warehouse folder is used instead, so the location is still one the cluster shares.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cohortlab_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/cohortlab/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared work root if none is configured."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so later stages do not recompute it.

    Reliable checkpoints are written to shared storage and survive executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh work folder and read it back."""
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ship_code() -> None:
    """Send this package's Python kernels to executors by value.

    Grouped-map and iterator UDFs run library functions in executor Python processes;
    registering the package with the serializer makes them work whether or not the
    package is installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    import cohortlab

    if not getattr(cohortlab, "_shipped", False):
        cloudpickle.register_pickle_by_value(sys.modules["cohortlab"])
        cohortlab._shipped = True

"""Jobs that evaluate scored predictions and training histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.calibration import calibrate, fit_curves
from cohortlab.operators.fedavg import fedavg
from cohortlab.operators.history import compare_runs as compare, dedupe_log, early_stop_summary as stop_summary
from cohortlab.session import new_work_dir
from cohortlab.sources.io import csv_reread, csv_sink, read_table

CLASS_ORDER = ["At Risk", "Disease", "Healthy"]


def _scored(spark, data_dir):
    return read_table(spark, data_dir, "scored_rows")


def _bin_pred(t: float = 0.0):
    return M.threshold(F.col("logit"), t)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary (logit >= 0) and three-class accuracy per model."""
    df = _scored(spark, data_dir).withColumn("_bp", _bin_pred())
    return df.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("_bp") == F.col("y_true")).cast("double")).alias("binary_acc"),
        F.try_divide(F.count(F.when(F.col("pred_class") == F.col("true_class"), 1)), F.count("true_class")).alias("class_acc"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-by-predicted class counts per model over the full label grid."""
    return M.confusion_matrix(_scored(spark, data_dir), "true_class", "pred_class", "model").select(
        "model", "true_class", "pred_class", "count")


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn and class-1 F1 per model, predicting 1 when the logit is at least 0."""
    return M.binary_f1(_scored(spark, data_dir), "y_true", _bin_pred(), "model").select("model", "tp", "fp", "fn", "f1")


def weighted_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 of the three-class predictions per model."""
    return M.weighted_prf(_scored(spark, data_dir), "true_class", "pred_class", "model")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary precision, recall, F1 and support per model."""
    return M.classification_report(_scored(spark, data_dir), "true_class", "pred_class", "model")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the class-1 probability per model."""
    return M.roc_auc(_scored(spark, data_dir), "y_true", "prob", "model").drop("variance")


def model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models, whether one ranks patients better or the difference may be chance."""
    return M.compare_aucs(_scored(spark, data_dir), "y_true", "prob", "model")


def calibrate_scores(spark: SparkSession, data_dir: str, curve_dir: str | None = None) -> DataFrame:
    """Every scored row with its probability calibrated to the outcomes of its model's rows.

    The fitted curves are saved in ``curve_dir``, a new folder (by default in the work folder), and applied from there.
    New scores are calibrated by ``calibration.calibrate`` with the table in that folder.
    """
    scored = _scored(spark, data_dir)
    path = curve_dir or new_work_dir(spark, "calibration")
    fit_curves(scored, "y_true", "prob", "model").write.parquet(path)
    return calibrate(scored, spark.read.parquet(path), "prob", "model").select("score_id", "model", "prob", "calibrated")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model within 0.005 of the exact value, from a score histogram."""
    return M.approx_roc_auc(_scored(spark, data_dir), "y_true", "prob", "model", max_error=0.005)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the probabilities per model (logs floored at -100)."""
    return M.log_loss(_scored(spark, data_dir), "y_true", "prob", "model")


def _true_index():
    arr = F.array(*[F.lit(c) for c in CLASS_ORDER])
    at = F.array_position(arr, F.col("true_class"))
    unknown = F.raise_error(F.concat(F.lit("no logit for class "), F.col("true_class")))
    return F.when(at > 0, at - 1).otherwise(unknown).cast("int")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax cross-entropy and argmax accuracy of the class logits per model.

    A labelled row whose class has no logit is an error that names the class.
    """
    df = _scored(spark, data_dir).filter(F.col("true_class").isNotNull())
    return M.cross_entropy(df, "class_logits", _true_index(), "model")


def evaluate_logits(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    """Row-weighted logit cross-entropy and accuracy of logit >= t per model."""
    return M.evaluate_logits(_scored(spark, data_dir), "y_true", "logit", "model", t)


def metrics_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and AUC of each model within each centre."""
    df = _scored(spark, data_dir).withColumn("_bp", _bin_pred())
    g = ["model", "CenterID"]
    base = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("_bp") == F.col("y_true")).cast("double")).alias("accuracy"),
        *[c for c in M.binary_counts(F.col("y_true"), F.col("_bp"))],
    ).withColumn("f1", M.safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    auc = M.roc_auc(df, "y_true", "prob", g).select(*g, "auc")
    return base.join(auc, g, "left").select("model", F.col("CenterID").alias("center"), "rows", "accuracy", "f1", "auc")


def decide_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three decision rules applied to every scored row."""
    df = _scored(spark, data_dir)
    return df.select(
        "score_id",
        M.threshold(F.col("prob"), 0.5, strict=True).alias("by_prob"),
        M.threshold(F.col("logit"), 0.5).alias("by_logit"),
        M.threshold(F.col("logit"), 0.0).alias("by_logit0"),
        M.argmax_position(F.col("class_logits")).alias("by_argmax"),
    )


def early_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and stop round per training run under patience 3 and min_delta 1e-6."""
    return stop_summary(read_table(spark, data_dir, "round_log"), patience=3, min_delta=1e-6)


def chosen_runs(log: DataFrame) -> list:
    """The smallest unweighted and the smallest weighted run id (None when absent)."""
    got = {r["weighted"]: r["run"] for r in log.groupBy("weighted").agg(F.min("run_id").alias("run")).collect()}
    return [got.get(False), got.get(True)]


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and loss of the first unweighted (a) and weighted (b) runs, by round."""
    log = read_table(spark, data_dir, "round_log")
    return compare(log, chosen_runs(log))


HISTORY_SCHEMA = "run_id bigint, round int, global_acc double, global_loss double"


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's per-round accuracy and loss written as a headed CSV folder and read back."""
    log = dedupe_log(read_table(spark, data_dir, "round_log"))
    hist = log.select("run_id", F.col("round").cast("int"), "global_acc", "global_loss").dropDuplicates(["run_id", "round"])
    path = new_work_dir(spark, "history")
    csv_sink(hist.orderBy("run_id", "round"), path)
    return csv_reread(spark, path, HISTORY_SCHEMA)


def fedavg_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean of the clients' tensors per run, round and tensor."""
    p = read_table(spark, data_dir, "client_params").dropDuplicates(["run_id", "round", "client", "name"])
    return fedavg(p, weighted=False).select("run_id", "round", "name", "values", "clients")


def fedavg_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count-weighted element-wise mean of the clients' tensors."""
    p = read_table(spark, data_dir, "client_params").dropDuplicates(["run_id", "round", "client", "name"])
    return fedavg(p, weighted=True).select("run_id", "round", "name", "values", "total_n")

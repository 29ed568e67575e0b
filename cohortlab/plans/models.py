"""Model jobs: kNN classifiers, PCA reports and network training on the cohort tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.columns import numeric_columns, q
from cohortlab.operators.encode import LabelCodes
from cohortlab.operators.impute import MedianImputer
from cohortlab.operators.knn import knn_join, neighbour_votes
from cohortlab.operators.mlp import NetSpec, eval_table, fit_network, training_table
from cohortlab.operators.pca import PCAState, fit_pca
from cohortlab.operators.scale import Standardizer
from cohortlab.operators.split import random_split, stratified_split
from cohortlab.session import cut_lineage
from cohortlab.plans.cohort import cleaned_sources, encode_gender, feature_columns, join_composite, join_patient

# --------------------------------------------------------------------------- kNN


class KnnClassifier:
    """Exact k-nearest-neighbour classifier over ``features`` arrays.

    ``fit`` keeps the (persisted) training rows; ``predict`` runs the blocked neighbour
    join and a vote. Predicting or evaluating before fitting is an error.
    """

    def __init__(self, k: int = 5, weights: str = "uniform"):
        if weights not in ("uniform", "distance"):
            raise ValueError("weights must be 'uniform' or 'distance'")
        self.k, self.weights = k, weights
        self.train: DataFrame | None = None
        self.codes: LabelCodes | None = None

    def fit(self, train: DataFrame, id_col: str, label: str, features: str = "features") -> "KnnClassifier":
        self.id_col, self.label, self.features = id_col, label, features
        self.codes = LabelCodes.fit_sorted(train, label)
        self.train = train.select(
            q(id_col).cast("long").alias("id"), F.col(features).alias("features"), self.codes.code_of(label).alias("code")
        ).persist()
        return self

    def _check(self):
        if self.train is None:
            raise RuntimeError("the classifier must be fitted before it predicts or is evaluated")

    def neighbours(self, query: DataFrame, id_col: str) -> DataFrame:
        """(query_id, train_id, rank, distance, label code) of the k nearest training rows."""
        self._check()
        qy = query.select(q(id_col).cast("long").alias("id"), F.col(self.features).alias("features"))
        return knn_join(self.train, qy, self.k, "id", "id", "features", label="code")

    def predict(self, query: DataFrame, id_col: str) -> DataFrame:
        """(query_id, pred code, pred label, score, prob of code 1, class shares)."""
        votes = neighbour_votes(self.neighbours(query, id_col), len(self.codes.labels), self.weights)
        prob = F.element_at("shares", 2) if len(self.codes.labels) > 1 else F.lit(0.0)
        return votes.select(
            "query_id", "pred", self.codes.label_of(F.col("pred")).alias("pred_label"), "score",
            prob.alias("prob"), "shares",
        )


@dataclass
class KnnBinaryReport:
    summary: DataFrame  # n_train, n_test, accuracy, f1, roc_auc
    report: DataFrame  # classification report
    predictions: DataFrame


def knn_binary_outcome(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> KnnBinaryReport:
    """Clean and join the sources, split stratified, scale on train, 5-NN vote, metrics."""
    s = cleaned_sources(spark, data_dir)
    cohort = encode_gender(join_composite(s["clinical"], s["ct"], s["pet"]))
    feats = [c for c in feature_columns(cohort) if c in numeric_columns(cohort)]
    cohort = cohort.withColumn("_rid", F.xxhash64("PatientID", "intake_id", "scan_id_x", "scan_id_y"))
    # The split cohort and the predictions are written as reliable checkpoints: later
    # steps are planned against short plans, and a lost executor does not recompute the
    # cleaning, joins and neighbour search behind them.
    parts = cut_lineage(stratified_split(cohort, "Outcome", ["PatientID", "_rid"], 0.2, seed), "knn_split")
    cohort_counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    imp = MedianImputer.fit(train, feats)
    sc = Standardizer.fit(imp.transform(train), feats)
    tr = imp.transform(train).select("_rid", "Outcome", sc.vector(feats).alias("features"))
    te = imp.transform(test).select("_rid", "Outcome", sc.vector(feats).alias("features")).persist()
    model = KnnClassifier(k, "uniform").fit(tr, "_rid", "Outcome")
    pred = model.predict(te, "_rid").join(te.select(F.col("_rid").alias("query_id"), "Outcome"), "query_id")
    pred = cut_lineage(pred.withColumn("y_pred", F.col("pred_label").cast("long")), "knn_predictions")
    stats = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("y_pred") == F.col("Outcome")).cast("double")).alias("accuracy"),
        *M.binary_counts(F.col("Outcome"), F.col("y_pred")),
    ).first()
    den = 2 * stats["tp"] + stats["fp"] + stats["fn"]
    f1 = (2 * stats["tp"] / den) if den else 0.0
    auc = M.roc_auc(pred, "Outcome", "prob").first()
    n_train = cohort_counts["train"]
    summary = spark.createDataFrame(
        [(n_train, stats["rows"], float(stats["accuracy"]), float(f1), auc["auc"] if auc else None)],
        "n_train bigint, n_test bigint, accuracy double, f1 double, roc_auc double",
    )
    rep = M.classification_report(pred.withColumn("t", F.col("Outcome").cast("string")).withColumn("p", F.col("y_pred").cast("string")), "t", "p")
    return KnnBinaryReport(summary, rep, pred)


@dataclass
class RiskReport:
    predictions: DataFrame  # sample_id, pred_Class, true_Class
    accuracy: DataFrame
    confusion: DataFrame
    report: DataFrame
    export: DataFrame  # raw test features with decoded predictions


def blood_features(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=("sample_id",))


def knn_multiclass_risk(blood: DataFrame, k: int = 7) -> RiskReport:
    """Distance-weighted 7-NN risk class of every test sample, with its reports."""
    feats = blood_features(blood)
    train = blood.filter((F.col("split") == "train") & F.col("Class").isNotNull())
    test = blood.filter(F.col("split") == "test")
    imp = MedianImputer.fit(train, feats)
    sc = Standardizer.fit(imp.transform(train), feats)
    tr = imp.transform(train).select("sample_id", "Class", sc.vector(feats).alias("features"))
    te = imp.transform(test).select("sample_id", sc.vector(feats).alias("features"))
    model = KnnClassifier(k, "distance").fit(tr, "sample_id", "Class")
    pred = model.predict(te, "sample_id").select(F.col("query_id").alias("sample_id"), F.col("pred_label").alias("pred_Class"))
    out = pred.join(test.select("sample_id", F.col("Class").alias("true_Class")), "sample_id", "inner").persist()
    acc = M.accuracy(out, "true_Class", "pred_Class").withColumnRenamed("rows", "test_rows")
    conf = M.confusion_matrix(out, "true_Class", "pred_Class")
    rep = M.classification_report(out, "true_Class", "pred_Class")
    export = test.drop("Class", "split").join(out, "sample_id", "inner")
    return RiskReport(out, acc, conf, rep, export)


# --------------------------------------------------------------------------- PCA


def pca_dataset(df: DataFrame, exclude_label: str = "Outcome") -> tuple[DataFrame, list[str], Standardizer]:
    """Numeric columns except every copy of the label, ids and timestamps; median-filled
    and standardized with population std."""
    feats = [c for c in feature_columns(df, exclude=("PatientID", "CenterID")) if c in numeric_columns(df)]
    feats = [c for c in feats if not c.startswith("CenterID")]
    imp = MedianImputer.fit(df, feats)
    filled = imp.transform(df)
    sc = Standardizer.fit(filled, feats)
    return sc.transform(filled), feats, sc


def pca_of(df: DataFrame) -> tuple[DataFrame, PCAState]:
    std, feats, _ = pca_dataset(df)
    std = std.persist()
    return std, fit_pca(std, feats, 2)


def pca_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five PCA inputs: each cleaned source, all three and clinical with CT joined on patient id."""
    s = cleaned_sources(spark, data_dir)
    # Each join is written down, as every statistic of its rows reads it; the second goes on from the first.
    clinical_ct = cut_lineage(join_patient([s["clinical"], s["ct"]]), "clinical_ct")
    return {
        "clinical": s["clinical"],
        "ct": s["ct"],
        "pet": s["pet"],
        "all3": cut_lineage(join_patient([clinical_ct, s["pet"]]), "all3"),
        "clinical_ct": clinical_ct,
    }


@dataclass
class PcaReport:
    ratios: DataFrame  # dataset, component, variance_ratio
    projections: dict = field(default_factory=dict)  # dataset -> (PatientID, PC1, PC2, label)
    top_features: dict = field(default_factory=dict)


def pca_by_source(spark: SparkSession, data_dir: str) -> PcaReport:
    from cohortlab.operators.pca import top_features

    rows, proj, tops = [], {}, {}
    for name, df in pca_datasets(spark, data_dir).items():
        std, state = pca_of(df)
        rows += [(name, "PC1", state.ratios[0]), (name, "PC2", state.ratios[1])]
        label = "Outcome" if "Outcome" in std.columns else "Outcome_x"
        proj[name] = std.select("PatientID", *state.scores(), q(label).alias("Outcome"))
        tops[name] = top_features(state, 10)
    ratios = spark.createDataFrame(rows, "dataset string, component string, variance_ratio double")
    return PcaReport(ratios, proj, tops)


# --------------------------------------------------------------------------- networks


def binary_cohort(spark: SparkSession, data_dir: str):
    """The cleaned, joined cohort with gender encoded and its numeric feature list."""
    s = cleaned_sources(spark, data_dir)
    cohort = encode_gender(join_composite(s["clinical"], s["ct"], s["pet"]))
    feats = [c for c in feature_columns(cohort) if c in numeric_columns(cohort)]
    cohort = cohort.withColumn("_rid", F.xxhash64("PatientID", "intake_id", "scan_id_x", "scan_id_y"))
    return cohort, feats


def mlp_binary_outcome(spark: SparkSession, data_dir: str, epochs: int = 50, seed: int = 42, lr: float = 1e-3):
    """Sigmoid d-128-64-1 network on a random 80/20 split; loss and test accuracy per epoch."""
    cohort, feats = binary_cohort(spark, data_dir)
    parts = random_split(cohort, ["PatientID", "_rid"], 0.8, seed).persist()
    train = parts.filter(F.col("part") == "train")
    test = parts.filter(F.col("part") == "test")
    imp = MedianImputer.fit(train, feats)
    sc = Standardizer.fit(imp.transform(train), feats)
    tr = imp.transform(train).select("_rid", "Outcome", sc.vector(feats).alias("features"))
    te = imp.transform(test).select("_rid", "Outcome", sc.vector(feats).alias("features"))
    spec = NetSpec([len(feats), 128, 64, 1], "sigmoid", lr, 32)
    res = fit_network(training_table(tr, "_rid", "features", "Outcome", seed=seed), spec, epochs,
                      evals=eval_table(te, "test", "_rid", "features", "Outcome"), seed=seed)
    rows = [(h["epoch"], h["train_loss"], h["test_acc"]) for h in res.history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_accuracy double"), res


@dataclass
class MulticlassReport:
    history: DataFrame
    test: DataFrame  # test loss and accuracy with the restored best weights
    confusion: DataFrame
    weighted: DataFrame
    params: np.ndarray | None = None


def mlp_multiclass_risk(spark: SparkSession, data_dir: str, max_epochs: int = 100, patience: int = 10, seed: int = 42):
    """Softmax d-64-64-K network with early stopping on validation loss; test reports."""
    from cohortlab.operators.mlp import score_network
    from cohortlab.plans.cohort import prepare_train_val_test

    rows, state = prepare_train_val_test(spark, data_dir, 0.2, seed)
    rows = rows.withColumn("_rid", F.xxhash64("PatientID", "CenterID", "label", "part")).persist()
    codes = LabelCodes.fit_sorted(rows.filter(F.col("part") == "train"), "label")
    K = len(codes.labels)
    coded = rows.withColumn("code", codes.code_of(F.col("label")))
    spec = NetSpec([len(state.names), 64, 64, K], "softmax", 1e-3, 32)
    tr = coded.filter(F.col("part") == "train")
    va = coded.filter(F.col("part") == "val")
    te = coded.filter(F.col("part") == "test")
    res = fit_network(training_table(tr, "_rid", "features", "code", seed=seed), spec, max_epochs,
                      evals=eval_table(va, "val", "_rid", "features", "code"), seed=seed, patience=patience,
                      min_delta=0.0, monitor="val")
    hist = spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["train_acc"], h["val_loss"], h["val_acc"]) for h in res.history],
        "epoch int, train_loss double, train_acc double, val_loss double, val_acc double",
    )
    scored = score_network(te, res.best_params, spec.sizes, keep=["_rid", "code"]).persist()
    test_metrics = M.cross_entropy(scored, "logits", F.col("code"))
    pred = scored.withColumn("pred", M.argmax_position(F.col("logits")))
    lab = pred.select(codes.label_of(F.col("code")).cast("string").alias("true_class"),
                      codes.label_of(F.col("pred")).cast("string").alias("pred_class"))
    return MulticlassReport(hist, test_metrics, M.confusion_matrix(lab, "true_class", "pred_class"),
                            M.weighted_prf(lab, "true_class", "pred_class"), res.best_params)

"""Logistic outcome models of the joined cohort: do they carry over to new centres, and what drives them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.columns import q, valid_number
from cohortlab.operators.logistic import fit_logistic, score_left_out

LABEL = "Outcome"


def validated_centers(cohort: DataFrame, features: list[str]) -> DataFrame:
    """One row per centre: the metrics of the model trained on all other centres, on this centre's patients.

    Patients without a centre are left out. Metrics are null where the training patients have one outcome only, and the
    AUC also where the centre's own do.
    """
    cohort = cohort.where("CenterID is not null")
    models = fit_logistic(cohort, features, LABEL, leave_out="CenterID")
    scored = score_left_out(cohort, models, "CenterID", LABEL).persist()
    right = (F.col("prob") > 0.5).cast("int") == F.col(LABEL)
    metrics = scored.groupBy("CenterID").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right.cast("double")).alias("accuracy"), F.avg("loss").alias("log_loss"))
    auc = M.roc_auc(scored, LABEL, "prob", "CenterID").select("CenterID", F.col("auc").alias("roc_auc"))
    trained = cohort.sparkSession.createDataFrame([(g, int(n)) for g, n in zip(models.left_out, models.rows)], "CenterID string, n_train long")
    return metrics.join(trained, "CenterID").join(auc, "CenterID", "left").select(F.col("CenterID").alias("center"), "n_train", "n_test", "accuracy", "log_loss", "roc_auc")


def risk_factors(cohort: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: its mean for either outcome, and its odds ratio per standard deviation, adjusted for all others.

    Means are those of cleaned, unscaled values that are not null. The odds ratio is null if the cohort has one outcome only.
    """
    models = fit_logistic(cohort, features, LABEL)
    means = cohort.agg(*[F.avg(F.when(q(LABEL) == y, valid_number(cohort, c))).alias(f"m{y}_{i}") for i, c in enumerate(features) for y in (0, 1)]).first()
    fitted = bool(len(models.weights)) and bool(models.two_labels[0])
    rows = [(c, means[f"m0_{i}"], means[f"m1_{i}"], float(np.exp(models.weights[0, i + 1])) if fitted else None) for i, c in enumerate(features)]
    return cohort.sparkSession.createDataFrame(rows, "feature string, mean_0 double, mean_1 double, odds_ratio double")

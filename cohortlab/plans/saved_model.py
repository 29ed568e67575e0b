"""A trained outcome network saved together with the feature state it was trained on."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M
from cohortlab.operators.encode import OneHot
from cohortlab.operators.mlp import score_network
from cohortlab.plans.cohort import FeatureState

KEYS = ["PatientID", "CenterID", "intake_id", "scan_id_x", "scan_id_y"]


@dataclass
class SavedModel:
    """Weights, layer sizes, and the names, levels, medians, means and deviations that make feature vectors."""

    state: FeatureState
    sizes: list[int]
    params: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row; an existing path is an error."""
        row = [(json.dumps(asdict(self.state)), self.sizes, np.asarray(self.params).tolist())]
        spark.createDataFrame(row, "state string, sizes array<int>, params array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        row = spark.read.parquet(path).first()
        state = json.loads(row["state"])
        return cls(FeatureState(**(state | {"onehot": OneHot(**state["onehot"])})), list(row["sizes"]), np.asarray(row["params"]))

    def score(self, cohort: DataFrame, keep) -> DataFrame:
        """``keep`` columns, label, logit and prob of every row, with nothing fitted anew."""
        rows = self.state.transform(cohort, keep=keep)
        scored = score_network(rows, self.params, self.sizes, keep=[*keep, "label"])
        logit = F.element_at("logits", 1)
        return scored.select(*keep, "label", logit.alias("logit"), (1.0 / (1.0 + F.exp(-logit))).alias("prob"))


def score_cohort(model: SavedModel, cohort: DataFrame) -> DataFrame:
    """Keys, ids, label, logit and prob of every row, and how well the model ranks the rows of its centre.

    ``center_auc`` is null where a centre has one label only; rows without a centre form a group of their own.
    """
    group = F.coalesce(F.concat(F.lit("="), "CenterID"), F.lit(""))
    scored = model.score(cohort, KEYS).withColumn("_center", group).persist()
    auc = M.roc_auc(scored, "label", "prob", "_center").select("_center", F.col("auc").alias("center_auc"))
    return scored.join(auc, "_center", "left").drop("_center")

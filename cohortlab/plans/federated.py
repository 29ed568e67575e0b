"""Federated training: one network per centre per round, averaged with FedAvg.

Clients are the centres of the training cohort. Each round is one Spark job in which
every client trains from the broadcast
global weights with a fresh Adam optimizer; the evaluation rows are scored in the same
job with the round's starting weights. Client tensors are averaged by Spark
aggregates (plainly or by client size), and only the new global model is collected. Each completed round is written to
a state folder, so a stopped run resumes from its last completed round.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.fedavg import fedavg
from cohortlab.operators.mlp import (
    EVAL_ROWS,
    NetSpec,
    epoch_results,
    eval_table,
    fit_network,
    flatten,
    forward,
    init_network,
    keep_groups,
    tensor_slices,
    training_table,
    unflatten,
)
from cohortlab.plans.cohort import FeatureState, build_cohort, fit_features
from cohortlab.session import cut_lineage, ship_code

HIDDEN = (128, 64)


@dataclass
class ClientData:
    rows: DataFrame  # (client, row_key, label, features), persisted
    sizes: DataFrame  # (client, rows)
    state: FeatureState
    test: DataFrame | None = None  # (CenterID, row_key, label, features) scaled with the pooled state


def _keyed(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("row_key", F.xxhash64("intake_id", "scan_id_x", "scan_id_y"))


def client_datasets(spark: SparkSession, data_dir: str, with_test: bool = False) -> ClientData:
    """Training cohort rows per centre, featurized once with the pooled training state.

    Rows without a centre are dropped; the per-client rows are persisted for the rounds.
    """
    train = _keyed(build_cohort(spark, data_dir, "train"))
    state = fit_features(train, exclude=("PatientID", "CenterID", "row_key"))
    rows = state.transform(train, keep=("CenterID", "row_key")).filter(F.col("CenterID").isNotNull())
    rows = rows.withColumnRenamed("CenterID", "client").persist()
    sizes = rows.groupBy("client").agg(F.count(F.lit(1)).alias("rows")).orderBy("client")
    test = None
    if with_test:
        t = _keyed(build_cohort(spark, data_dir, "test"))
        test = state.transform(t, keep=("CenterID", "row_key"))
    return ClientData(rows, sizes, state, test)


def _client_tensors(results: DataFrame, sizes) -> DataFrame:
    """Training result rows as (client, shard, name, n, values) tensors; n counts all rows of the client."""
    tr = results.filter(F.col("role") == "train")
    tensors = F.array(*[
        F.struct(F.lit(name).alias("name"), F.slice("params", start, length).alias("values"))
        for name, start, length in tensor_slices(sizes)
    ])
    return tr.select(
        F.regexp_extract("grp", r"^(.*)#[^#]*$", 1).alias("client"), F.col("grp").alias("shard"), F.col("client_rows").alias("n"),
        F.explode(tensors).alias("t"),
    ).select("client", "shard", "n", "t.name", "t.values")


def average_round(results: DataFrame, sizes, weighted: bool) -> tuple[np.ndarray, DataFrame]:
    """FedAvg of one round's client tensors; returns (global vector, per-client tensors)."""
    per_client = fedavg(_client_tensors(results, sizes), group_cols=["client"], weighted=True).select(
        "client", "name", F.col("total_n").alias("n"), "values"
    )
    glob = fedavg(per_client.withColumn("_g", F.lit(0)), group_cols=["_g"], weighted=weighted)
    got = {r["name"]: np.asarray(r["values"]) for r in glob.select("name", "values").collect()}
    vec = np.concatenate([got[name] for name, _, _ in tensor_slices(sizes)])
    return vec, per_client


@dataclass
class FederatedResult:
    history: list = field(default_factory=list)  # (round, global_acc, global_loss)
    best_params: np.ndarray | None = None
    last_params: np.ndarray | None = None
    best_round: int | None = None
    client_sizes: list = field(default_factory=list)
    state_dir: str | None = None


STATE_SCHEMA = "round int, params array<double>, best array<double>, info string"


def _save_round(spark: SparkSession, state_dir: str, r: int, params: np.ndarray, best: np.ndarray, info: dict) -> None:
    """Write one completed round (global and best weights, history) to the state folder."""
    row = [(int(r), params.tolist(), best.tolist(), json.dumps(info))]
    spark.createDataFrame(row, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/round={r:04d}")


def _load_latest(spark: SparkSession, state_dir: str):
    """The last completed round in the state folder, or None for a fresh run."""
    try:
        st = spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/round=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no round written yet
    row = st.orderBy(F.desc("round")).limit(1).collect()
    if not row:
        return None
    r = row[0]
    return r["round"], np.asarray(r["params"]), np.asarray(r["best"]), json.loads(r["info"])


def federated_fit(
    data: ClientData,
    weighted: bool = False,
    rounds: int = 10,
    local_epochs: int = 1,
    lr: float = 1e-3,
    batch_size: int = 32,
    patience: int = 3,
    min_delta: float = 1e-6,
    seed: int = 42,
    state_dir: str | None = None,
) -> FederatedResult:
    """FedAvg rounds monitored on ``data.test``, stopping after ``patience`` rounds whose
    loss does not improve by more than ``min_delta``.

    A state folder on shared storage (``state_dir``) makes the run resumable: completed rounds are
    read back and training continues from the last one.
    """
    d = len(data.state.names)
    spec = NetSpec([d, *HIDDEN, 1], "logit", lr, batch_size)
    train = training_table(data.rows, "row_key", "features", "label", group="client", seed=seed)
    evals = eval_table(data.test, "test", "row_key", "features", "label")
    table = keep_groups(train.unionByName(evals))
    params = flatten(init_network(spec.sizes, seed))
    history: list = []
    best_loss, best_params, best_round, wait = None, params.copy(), None, 0
    start = 1
    spark = data.rows.sparkSession
    resumed = _load_latest(spark, state_dir) if state_dir else None
    if resumed:
        r, params, best_params, info = resumed
        history = [tuple(h) for h in info["history"]]
        best_loss, best_round, wait = info["best_loss"], info["best_round"], info["wait"]
        start = r + 1
        if info.get("stopped"):
            start = rounds + 1
    r = start
    pending_round = None
    stopped = False
    while True:
        training = r <= rounds and not stopped
        job_data = table if training else table.filter(F.col("role") != "train")
        res, bc = epoch_results(job_data, spec, params, None, seed, r, local_epochs)
        res = res.persist()
        ev = res.filter(F.col("role") != "train").agg(F.sum("n"), F.sum("loss_sum"), F.sum("correct")).first()
        if pending_round is not None:
            n = ev[0] or 0
            loss = (ev[1] / n) if n else 0.0
            acc = (ev[2] / n) if n else 0.0
            history.append((pending_round, acc, loss))
            if best_loss is None or loss + min_delta < best_loss:
                best_loss, best_params, best_round, wait = loss, params.copy(), pending_round, 0
            else:
                wait += 1
                stopped = wait >= patience
            if state_dir:
                _save_round(spark, state_dir, pending_round, params, best_params,
                            {"history": history, "best_loss": best_loss, "best_round": best_round,
                             "wait": wait, "stopped": stopped})
            pending_round = None
        if not training or stopped:
            res.unpersist()
            bc.unpersist()
            break
        new_params, _ = average_round(res, spec.sizes, weighted)
        res.unpersist()
        bc.unpersist()
        params = new_params
        pending_round = r
        r += 1
    table.unpersist()
    sizes = [(row["client"], row["rows"]) for row in data.sizes.collect()]
    return FederatedResult(history, best_params, params, best_round, sizes, state_dir)


def compare_weightings(data: ClientData, state_dir: str, **settings) -> tuple[DataFrame, dict[str, FederatedResult]]:
    """The histories of a plain and a size-weighted run on the same clients, side by side; and both results.

    A run's columns are null once it has stopped. Each run keeps its rounds in a folder of its own in ``state_dir``, from which
    it resumes, and its history beside them.
    """
    results, merged = {}, None
    for name in ("plain", "weighted"):
        results[name] = res = federated_fit(data, weighted=name == "weighted", state_dir=f"{state_dir}/{name}", **settings)
        history = history_frame(data.rows.sparkSession, res)
        history.write.mode("ignore").parquet(f"{state_dir}/{name}_history")
        history = history.toDF("round", f"acc_{name}", f"loss_{name}")
        merged = history if merged is None else merged.join(history, "round", "full")
    return merged.orderBy("round"), results


def _center_scores(sizes: list[int], common: np.ndarray):
    """Scores a block of one centre's test rows under its own model and the ``common`` ones."""
    def score(models: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(models):
            return pd.DataFrame({"client": [], "correct": []})
        x, y = np.stack(rows["features"].to_numpy()).astype(np.float64), rows["label"].to_numpy()
        vectors = [np.asarray(models["params"].iloc[0]), *common]
        correct = [float(((forward(unflatten(v, sizes), x)[:, 0] > 0) == (y == 1)).sum()) for v in vectors]
        return pd.DataFrame({"client": [models["client"].iloc[0]], "correct": [correct]})

    return score


def gain_by_center(data: ClientData, epochs: int = 10, lr: float = 1e-3, batch_size: int = 32, seed: int = 42, state_dir: str | None = None) -> DataFrame:
    """Per centre, the test accuracy of a network trained on its own rows, of the federated one and of one trained on all rows.

    All three start from the same weights. The centres' own models stay distributed: they meet their test rows in a join by
    centre, in blocks of at most about ``EVAL_ROWS`` rows, which also score the two common models.
    """
    ship_code()
    spec = NetSpec([len(data.state.names), *HIDDEN, 1], "logit", lr, batch_size)
    federated = federated_fit(data, lr=lr, batch_size=batch_size, seed=seed, state_dir=state_dir).best_params
    pooled = fit_network(training_table(data.rows, "row_key", "features", "label", seed=seed), spec, epochs, seed=seed).last_params
    own = training_table(data.rows, "row_key", "features", "label", group="client", seed=seed)
    trained, weights = epoch_results(own, spec, flatten(init_network(spec.sizes, seed)), None, seed, 1, epochs)
    models = cut_lineage(trained.select(F.regexp_extract("grp", r"^(.*)#[^#]*$", 1).alias("client"), "params"), "center_models")
    weights.unpersist()

    tested = data.test.where("CenterID is not null").groupBy(F.col("CenterID").alias("client")).agg(F.count(F.lit(1)).alias("n_test"))
    blocks = tested.withColumn("blocks", F.expr(f"cast((n_test - 1) div {EVAL_ROWS} + 1 as int)"))
    rows = data.test.withColumnRenamed("CenterID", "client").join(blocks, "client").select("client", F.pmod(F.xxhash64("row_key"), F.col("blocks")).cast("int").alias("block"), "label", "features")
    copies = models.join(blocks, "client").select("client", "params", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    scores = copies.groupBy("client", "block").cogroup(rows.groupBy("client", "block")).applyInPandas(
        _center_scores(spec.sizes, [federated, pooled]), "client string, correct array<double>")
    names = ("acc_local", "acc_federated", "acc_pooled")
    right = scores.groupBy("client").agg(*[F.sum(F.col("correct")[i]).alias(n) for i, n in enumerate(names)])
    n_test = F.coalesce("n_test", F.lit(0).cast("long"))
    return data.sizes.join(tested, "client", "left").join(right, "client", "left").select(
        F.col("client").alias("center"), F.col("rows").alias("n_train"), n_test.alias("n_test"), *[(F.col(n) / F.col("n_test")).alias(n) for n in names])


def history_frame(spark: SparkSession, result: FederatedResult) -> DataFrame:
    return spark.createDataFrame(
        [(int(r), float(a), float(lo)) for r, a, lo in result.history], "round int, global_acc double, global_loss double"
    )


def params_frame(spark: SparkSession, vec: np.ndarray, sizes) -> DataFrame:
    """A parameter vector as (name, values) rows."""
    rows = [(name, vec[s - 1:s - 1 + n].tolist()) for name, s, n in tensor_slices(sizes)]
    return spark.createDataFrame(rows, "name string, values array<double>")

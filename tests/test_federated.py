"""Federated runs resume, compare, and score: the laws that tie their figures together."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.jobs import models
from cohortlab.plans.cohort import build_cohort
from cohortlab.plans.federated import client_datasets, compare_weightings, federated_fit, gain_by_center
from cohortlab.plans.saved_model import SavedModel, score_cohort


@pytest.fixture(scope="module")
def clients(spark, small_dir):
    return client_datasets(spark, small_dir, with_test=True)


@pytest.fixture(scope="module")
def run(clients, tmp_path_factory):
    return federated_fit(clients, rounds=3, state_dir=str(tmp_path_factory.mktemp("state")))


def test_a_stopped_run_goes_on_from_its_last_round(spark, small_dir, scratch, run):
    first = models.federated_fit(spark, small_dir, rounds=1, state_dir=scratch).collect()
    both = models.federated_fit(spark, small_dir, rounds=3, state_dir=scratch).collect()
    assert [r.round for r in both] == [1, 2, 3] and both[0] == first[0]
    np.testing.assert_allclose([(r.global_acc, r.global_loss) for r in both], [h[1:] for h in run.history], rtol=1e-9)


def test_weightings_agree_on_clients_of_equal_size(spark, clients, scratch, run):
    report, results = compare_weightings(clients, scratch, rounds=3)
    rows = report.collect()
    np.testing.assert_allclose([r.loss_plain for r in rows], [h[2] for h in run.history], rtol=1e-9)
    assert results["plain"].client_sizes == results["weighted"].client_sizes
    assert any(r.loss_plain != r.loss_weighted for r in rows)
    assert spark.read.parquet(f"{scratch}/weighted_history").count() == 3
    # made up: each of two clients gets a copy of the same rows
    one = clients.rows.limit(40)
    clients_alike = type(clients)(one.withColumn("client", F.explode(F.array(F.lit("a"), F.lit("b")))), clients.sizes, clients.state, clients.test)
    for r in compare_weightings(clients_alike, f"{scratch}/alike", rounds=2)[0].collect():
        assert r.loss_plain == pytest.approx(r.loss_weighted, rel=1e-9)


def test_saved_model_scores_as_its_best_round(spark, small_dir, clients, scratch, run):
    SavedModel(clients.state, [len(clients.state.names), 128, 64, 1], run.best_params).save(spark, f"{scratch}/model")
    cohort = build_cohort(spark, small_dir, "test")
    scored = score_cohort(SavedModel.load(spark, f"{scratch}/model"), cohort).toPandas()
    assert len(scored) == cohort.count()
    _, acc, loss = run.history[run.best_round - 1]
    z, y = scored["logit"].to_numpy(), scored["label"].to_numpy()
    assert np.mean(np.logaddexp(0, z) - y * z) == pytest.approx(loss, rel=1e-9)
    assert np.mean((z > 0) == y) == pytest.approx(acc)
    for _, part in scored.groupby("CenterID", dropna=False):
        ones, zeros = part.loc[part["label"] == 1, "prob"].to_numpy(), part.loc[part["label"] == 0, "prob"].to_numpy()
        found = part["center_auc"].unique()
        assert len(found) == 1
        if len(ones) and len(zeros):
            assert found[0] == pytest.approx(np.mean((ones[:, None] > zeros) + 0.5 * (ones[:, None] == zeros)))
        else:
            assert np.isnan(found[0])


def test_gain_adds_up_to_the_global_accuracy(spark, clients, scratch):
    state = f"{scratch}/state"
    got = gain_by_center(clients, epochs=2, state_dir=state).toPandas()
    sizes = {r.client: r.rows for r in clients.sizes.collect()}
    assert dict(zip(got["center"], got["n_train"])) == sizes
    tested = got[got["n_test"] > 0]
    for c in ("acc_local", "acc_federated", "acc_pooled"):
        right = tested[c] * tested["n_test"]
        np.testing.assert_allclose(right, right.round(), atol=1e-9)
        assert got.loc[got["n_test"] == 0, c].isna().all()
    best = federated_fit(clients, state_dir=state)  # already complete: read back
    members = clients.test.where(F.col("CenterID").isin(list(sizes))).count()
    assert tested["n_test"].sum() == members
    if members == clients.test.count():
        assert (tested["acc_federated"] * tested["n_test"]).sum() / members == pytest.approx(best.history[best.best_round - 1][1])

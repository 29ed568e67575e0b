"""Jobs that fit and apply the kNN, PCA and network models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.encode import LabelCodes
from cohortlab.operators.knn import knn_join as neighbours, neighbour_votes
from cohortlab.operators.mlp import NetSpec, eval_table, fit_network, training_table
from cohortlab.operators.pca import top_features
from cohortlab.plans import models as P
from cohortlab.plans.cohort import build_cohort, clean_tables
from cohortlab.plans.attrition import kept_cohort
from cohortlab.plans.outcome_models import risk_factors, validated_centers
from cohortlab.plans.federated import HIDDEN, client_datasets, compare_weightings, federated_fit as fed_fit, gain_by_center, history_frame
from cohortlab.plans.saved_model import SavedModel, score_cohort
from cohortlab.jobs.features import scaled_split
from cohortlab.session import new_work_dir
from cohortlab.sources.io import csv_reread, csv_sink, read_table


def _knn_inputs(spark, data_dir):
    """Training rows with a class and test rows, scaled as standardize_fitted does."""
    df = read_table(spark, data_dir, "blood_panel")
    feats, imp, sc = scaled_split(df)
    filled = imp.transform(df)
    train = filled.filter((F.col("split") == "train") & F.col("Class").isNotNull()).select(
        F.col("sample_id").alias("id"), "Class", sc.vector(feats).alias("features"))
    test = filled.filter(F.col("split") == "test").select(F.col("sample_id").alias("id"), sc.vector(feats).alias("features"))
    codes = LabelCodes.fit_sorted(train, "Class")
    return train, test, codes


def knn_join(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The k nearest training samples of each test sample by exact Euclidean distance."""
    train, test, _ = _knn_inputs(spark, data_dir)
    return neighbours(train, test, k, "id", "id")


def _coded_neighbours(spark, data_dir, k):
    train, test, codes = _knn_inputs(spark, data_dir)
    coded = train.withColumn("code", codes.code_of("Class"))
    return neighbours(coded, test, k, "id", "id", label="code"), codes


def knn_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority class code of each test sample's 5 nearest training samples."""
    nb, codes = _coded_neighbours(spark, data_dir, 5)
    v = neighbour_votes(nb, len(codes.labels), "uniform")
    return v.select(F.col("query_id").alias("sample_id"), "pred", F.col("score").cast("int").alias("votes"))


def knn_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class code of each test sample by 1/d-weighted vote of its 7 nearest samples."""
    nb, codes = _coded_neighbours(spark, data_dir, 7)
    v = neighbour_votes(nb, len(codes.labels), "distance")
    return v.select(F.col("query_id").alias("sample_id"), "pred", F.col("score").alias("weight"))


def knn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each class among each test sample's 5 nearest training samples."""
    nb, codes = _coded_neighbours(spark, data_dir, 5)
    v = neighbour_votes(nb, len(codes.labels), "uniform")
    names = F.array(*[F.lit(c) for c in codes.labels])
    return v.select(F.col("query_id").alias("sample_id"), F.posexplode("shares").alias("pos", "share")).select(
        "sample_id", F.element_at(names, F.col("pos") + 1).alias("label"), "share")


def knn_binary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome by 5-NN on the cleaned, joined cohort: sizes, accuracy, F1 and AUC."""
    return P.knn_binary_outcome(spark, data_dir).summary


def knn_multiclass_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk class of each test blood sample by distance-weighted 7-NN."""
    return P.knn_multiclass_risk(read_table(spark, data_dir, "blood_panel")).predictions.select(
        "sample_id", "pred_Class", "true_Class")


EXPORT_FEATURES = (
    "Age BMI Cholesterol BloodPressure HeartRate Hemoglobin Glucose SmokingStatus PhysicalActivity FamilyHistory "
    "LDL HDL Triglycerides CRP WhiteBloodCellCount Platelets VitaminD Calcium KidneyFunction LiverEnzymes"
).split()


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw test features with predicted and true class, written as a headed CSV folder."""
    blood = read_table(spark, data_dir, "blood_panel")
    rep = P.knn_multiclass_risk(blood)
    feats = P.blood_features(blood)
    out = rep.export.select("sample_id", *feats, "pred_Class", "true_Class")
    path = new_work_dir(spark, "predictions")
    csv_sink(out, path)
    schema = ", ".join(["sample_id bigint", *[f"`{c}` double" for c in feats], "pred_Class string", "true_Class string"])
    return csv_reread(spark, path, schema)


def _ct_pca(spark, data_dir):
    ct = clean_tables({"ct": read_table(spark, data_dir, "ct_features")})["ct"]
    return P.pca_of(ct)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """CT rows projected onto their first two principal components."""
    std, state = _ct_pca(spark, data_dir)
    return std.select("PatientID", *state.scores(), "Outcome")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the standardized CT variance explained by PC1, PC2 and both."""
    _, state = _ct_pca(spark, data_dir)
    r = state.ratios
    return spark.createDataFrame([("PC1", r[0]), ("PC2", r[1]), ("total", r[0] + r[1])], "component string, ratio double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit principal axes of the standardized CT features."""
    _, state = _ct_pca(spark, data_dir)
    rows = [(f, float(state.loadings[i, 0]), float(state.loadings[i, 1])) for i, f in enumerate(state.features)]
    return spark.createDataFrame(rows, "feature string, PC1 double, PC2 double")


def pca_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten CT features with the largest |PC1| + |PC2| loading."""
    _, state = _ct_pca(spark, data_dir)
    return spark.createDataFrame(top_features(state, 10), "rank int, feature string, score double")


def pca_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance ratio of PC1 and PC2 for each cleaned source and two joins."""
    return P.pca_by_source(spark, data_dir).ratios


def mlp_binary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training loss and test accuracy of the sigmoid network on the cohort."""
    hist, _ = P.mlp_binary_outcome(spark, data_dir, epochs=50)
    return hist


def mlp_multiclass_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch losses and accuracies of the early-stopped softmax network."""
    return P.mlp_multiclass_risk(spark, data_dir).history


def mlp_fit_binary(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Loss per epoch of a d-128-64-1 sigmoid network predicting the blood panel's Disease class."""
    train, test, _ = _knn_inputs(spark, data_dir)
    tr = train.withColumn("y", (F.col("Class") == "Disease").cast("int"))
    spec = NetSpec([20, 128, 64, 1], "sigmoid", 1e-3, 32)
    res = fit_network(training_table(tr, "id", "features", "y"), spec, epochs)
    return spark.createDataFrame([(h["epoch"], h["train_loss"], h["train_acc"]) for h in res.history],
                                 "epoch int, train_loss double, train_acc double")


def mlp_fit_multiclass(spark: SparkSession, data_dir: str, max_epochs: int = 100) -> DataFrame:
    """Per-epoch losses of a d-64-64-3 softmax network on the blood panel, early-stopped on a
    validation carve-out of the training split (patience 10)."""
    from cohortlab.operators.split import stratified_split

    train, _, codes = _knn_inputs(spark, data_dir)
    coded = train.withColumn("code", codes.code_of("Class"))
    parts = stratified_split(coded, "code", "id", 0.2, 42).persist()
    tr = parts.filter(F.col("part") == "train")
    va = parts.filter(F.col("part") == "test")
    spec = NetSpec([20, 64, 64, len(codes.labels)], "softmax", 1e-3, 32)
    res = fit_network(training_table(tr, "id", "features", "code"), spec, max_epochs,
                      evals=eval_table(va, "val", "id", "features", "code"), patience=10, monitor="val")
    return spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["train_acc"], h["val_loss"], h["val_acc"]) for h in res.history],
        "epoch int, train_loss double, train_acc double, val_loss double, val_acc double")


def federated_fit(spark: SparkSession, data_dir: str, weighted: bool = False, state_dir: str | None = None, rounds: int = 10) -> DataFrame:
    """Round history of FedAvg training over the centres, monitored on the test cohort.

    ``state_dir``, on shared storage, keeps every completed round: called with it again, a stopped run goes on from there.
    """
    data = client_datasets(spark, data_dir, with_test=True)
    res = fed_fit(data, weighted=weighted, rounds=rounds, state_dir=state_dir or new_work_dir(spark, "federated"))
    return history_frame(spark, res)


def federated_fit_weighted(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Histories of plain and size-weighted federated training on the same centres, by round."""
    data = client_datasets(spark, data_dir, with_test=True)
    return compare_weightings(data, state_dir or new_work_dir(spark, "federated_weightings"))[0]


def federated_gain_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy at each centre of training alone, federated and on pooled data."""
    return gain_by_center(client_datasets(spark, data_dir, with_test=True), state_dir=new_work_dir(spark, "federated"))


def mlp_score_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every row of the test cohort under the best federated model, saved and read back, and the AUC within each centre."""
    data = client_datasets(spark, data_dir, with_test=True)
    best = fed_fit(data, state_dir=new_work_dir(spark, "federated")).best_params
    path = new_work_dir(spark, "outcome_model")
    SavedModel(data.state, [len(data.state.names), *HIDDEN, 1], best).save(spark, path)
    return score_cohort(SavedModel.load(spark, path), build_cohort(spark, data_dir, "test"))


def client_local_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One local epoch per centre from the initial global weights: each client's tensors,
    row count and mean training loss."""
    from cohortlab.operators.mlp import epoch_results, flatten, init_network
    from cohortlab.plans.federated import _client_tensors

    data = client_datasets(spark, data_dir)
    spec = NetSpec([len(data.state.names), *HIDDEN, 1], "logit", 1e-3, 32)
    table = training_table(data.rows, "row_key", "features", "label", group="client")
    res, bc = epoch_results(table, spec, flatten(init_network(spec.sizes, 42)), None, 42, 1)
    res = res.persist()
    loss = res.filter(F.col("role") == "train").select(
        F.regexp_extract("grp", r"^(.*)#[^#]*$", 1).alias("client"), "n", "loss_sum", "client_rows").groupBy("client").agg(
        F.max("client_rows").alias("n"), (F.sum("loss_sum") / F.sum("n")).alias("loss"))
    from cohortlab.operators.fedavg import fedavg

    tensors = fedavg(_client_tensors(res, spec.sizes), group_cols=["client"], weighted=True).select("client", "name", "values")
    return loss.join(tensors, "client").select("client", "n", "loss", "name", "values")


def mlp_score(spark: SparkSession, data_dir: str, params=None, hidden: int = 4) -> DataFrame:
    """Forward pass of a given d-hidden-1 network over the scaled test blood samples."""
    from cohortlab.operators.mlp import score_network

    df = read_table(spark, data_dir, "blood_panel")
    feats, imp, sc = scaled_split(df)
    test = imp.transform(df.filter(F.col("split") == "test")).select("sample_id", sc.vector(feats).alias("features"))
    if params is None:
        raise ValueError("mlp_score needs the network parameters as a flat vector")
    out = score_network(test, params, [len(feats), hidden, 1], keep=["sample_id"])
    z = F.element_at("logits", 1)
    return out.select("sample_id", z.alias("logit"), (1.0 / (1.0 + F.exp(-z))).alias("prob"))


def validate_across_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, log loss and AUC of an outcome model at each centre, trained on all other centres."""
    return validated_centers(*kept_cohort(spark, data_dir))


def outcome_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group means and adjusted odds ratio of every clinical and imaging measurement."""
    return risk_factors(*kept_cohort(spark, data_dir))

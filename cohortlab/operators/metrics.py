"""Classification metrics as grouped aggregates over prediction tables.

Every function takes the column names it needs and optional grouping columns, and
returns a DataFrame with one row per group. Nothing but the final rows is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import q
from cohortlab.operators.ranking import label_counts, labels_below


def _g(group_cols) -> list[str]:
    if group_cols is None:
        return []
    return [group_cols] if isinstance(group_cols, str) else list(group_cols)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def argmax_position(arr: Column) -> Column:
    """0-based position of the largest element, ties to the lower position."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def threshold(score: Column, t: float, strict: bool = False) -> Column:
    """1 where ``score >= t`` (or ``> t`` when strict), else 0; null stays null."""
    return (score > F.lit(t) if strict else score >= F.lit(t)).cast("int")


def accuracy(df: DataFrame, label: str, pred: Column | str, group_cols=None, name: str = "accuracy") -> DataFrame:
    """Share of rows whose prediction equals the label (rows with a null label left out)."""
    p = q(pred) if isinstance(pred, str) else pred
    y = q(label)
    return df.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.when(y.isNotNull(), (p == y).cast("int"))) / F.count(y)).alias(name),
    )


def binary_counts(y: Column, pred: Column) -> list[Column]:
    return [
        F.count(F.when((pred == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((pred == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((pred == 0) & (y == 1), 1)).alias("fn"),
        F.count(F.when((pred == 0) & (y == 0), 1)).alias("tn"),
    ]


def binary_f1(df: DataFrame, label: str, pred: Column, group_cols=None) -> DataFrame:
    """tp, fp, fn and F1 of class 1; F1 is 0 when 2tp + fp + fn is 0."""
    out = df.groupBy(*_g(group_cols)).agg(*binary_counts(q(label), pred))
    return out.withColumn(
        "f1", safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    ).drop("tn")


def _label_grid(df: DataFrame, y: str, p: str, group_cols) -> DataFrame:
    """Per group, the sorted union of true and predicted labels (a handful of classes)."""
    g = _g(group_cols)
    labels = df.select(*g, q(y).alias("cls")).union(df.select(*g, q(p).alias("cls"))).filter(F.col("cls").isNotNull())
    return labels.groupBy(*g, "cls").agg(F.lit(1).alias("_one")).drop("_one")


def confusion_matrix(df: DataFrame, label: str, pred: str, group_cols=None) -> DataFrame:
    """Counts per (true, predicted) over the full label grid of each group, zeros included.

    Rows with a null label are left out.
    """
    g = _g(group_cols)
    rows = df.filter(q(label).isNotNull())
    counts = rows.groupBy(*g, q(label).alias("true_class"), q(pred).alias("pred_class")).count()
    classes = _label_grid(rows, label, pred, g)
    grid = classes.withColumnRenamed("cls", "true_class").join(
        classes.withColumnRenamed("cls", "pred_class"), on=g, how="inner"
    ) if g else classes.withColumnRenamed("cls", "true_class").join(
        classes.withColumnRenamed("cls", "pred_class"), how="inner"
    )
    return (
        grid.join(counts, on=[*g, "true_class", "pred_class"], how="left")
        .select(*g, "true_class", "pred_class", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )


def per_class_scores(df: DataFrame, label: str, pred: str, group_cols=None) -> DataFrame:
    """Per group and class: tp, support (true count), predicted count, precision, recall, F1.

    Classes are the sorted union of true and predicted labels; a zero denominator gives 0.
    """
    g = _g(group_cols)
    rows = df.filter(q(label).isNotNull())
    y, p = q(label), q(pred)
    tp = rows.filter(y == p).groupBy(*g, y.alias("cls")).agg(F.count(F.lit(1)).alias("tp"))
    sup = rows.groupBy(*g, y.alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    prd = rows.filter(p.isNotNull()).groupBy(*g, p.alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    classes = _label_grid(rows, label, pred, g)
    keys = [*g, "cls"]
    t = (
        classes.join(tp, keys, "left").join(sup, keys, "left").join(prd, keys, "left")
        .select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "support", "predicted")])
    )
    t = t.withColumn("precision", safe_ratio(F.col("tp"), F.col("predicted")))
    t = t.withColumn("recall", safe_ratio(F.col("tp"), F.col("support")))
    return t.withColumn(
        "f1",
        safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


def weighted_prf(df: DataFrame, label: str, pred: str, group_cols=None) -> DataFrame:
    """Precision, recall and F1 averaged over classes, weighted by class support."""
    g = _g(group_cols)
    pc = per_class_scores(df, label, pred, g)
    tot = F.sum("support")
    return pc.groupBy(*g).agg(
        *[safe_ratio(F.sum(F.col(m) * F.col("support")), tot).alias(m) for m in ("precision", "recall", "f1")]
    )


def classification_report(df: DataFrame, label: str, pred: str, group_cols=None) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows per group."""
    g = _g(group_cols)
    pc = per_class_scores(df, label, pred, g)
    classes = pc.select(*g, F.col("cls").alias("entry"), "precision", "recall", "f1", "support")
    tot = F.sum("support")
    summary = pc.groupBy(*g).agg(
        tot.alias("support"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        *[safe_ratio(F.sum(F.col(m) * F.col("support")), tot).alias("w" + m[0]) for m in ("precision", "recall", "f1")],
    )
    acc = summary.select(
        *g, F.lit("accuracy").alias("entry"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), safe_ratio(F.col("tp"), F.col("support")).alias("f1"), "support",
    )
    macro = summary.select(*g, F.lit("macro avg").alias("entry"), F.col("mp").alias("precision"),
                           F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = summary.select(*g, F.lit("weighted avg").alias("entry"), F.col("wp").alias("precision"),
                              F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def roc_auc(df: DataFrame, label: str, score: str, group_cols=None, buckets: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group, with its variance; ties count one half.

    Rows with a null score are left out. auc is null for a group with no positive or no
    negative. ``variance`` is that of the auc as an estimate: the spread, over positives, of the
    share of negatives they outrank, and over negatives of the share of positives above them, each
    divided by its number of rows. It is null with fewer than two rows of either label. No window
    holds a whole group's scores.
    """
    g = _g(group_cols)
    ranked = labels_below(label_counts(df, label, score, g, buckets), g)
    pos, neg = F.col("pos"), F.col("neg")
    outranked = F.col("neg_below") + 0.5 * neg  # negatives below a positive of this score
    reached = F.col("pos_below") + 0.5 * pos  # positives below a negative of this score
    out = ranked.groupBy(*g).agg(
        F.sum(pos).cast("long").alias("positives"), F.sum(neg).cast("long").alias("negatives"),
        F.sum(pos * outranked).alias("_area"), F.sum(pos * outranked * outranked).alias("_p2"),
        F.sum(neg * reached).alias("_below"), F.sum(neg * reached * reached).alias("_n2"),
    )
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")

    def spread(total: str, squares: str, rows: Column, others: Column) -> Column:
        """Sample variance of the shares, divided by their number."""
        return F.greatest(F.lit(0.0), F.col(squares) - F.col(total) * F.col(total) / rows) / (others * others * (rows - 1) * rows)

    return out.select(
        *g, "positives", "negatives",
        F.when((p > 0) & (n > 0), F.col("_area") / (p * n)).alias("auc"),
        F.when((p > 1) & (n > 1), spread("_area", "_p2", p, n) + spread("_below", "_n2", n, p)).alias("variance"),
    )


def compare_aucs(df: DataFrame, label: str, score: str, model: str, z: float = 1.96) -> DataFrame:
    """For each pair of models, the difference of their AUCs with its standard error and interval of ``z`` errors.

    The models count as judged on separate rows. What depends on an AUC or variance that is null is null.
    """
    found = roc_auc(df, label, score, model).where(q(model).isNotNull())
    a, b = (found.select(q(model).alias(f"model_{x}"), F.col("auc").alias(f"auc_{x}"), F.col("variance").alias(f"_v{x}")) for x in "ab")
    difference, error = F.col("difference"), F.col("std_error")
    return (
        a.join(b, F.col("model_a") < F.col("model_b"))  # one row per model on either side
        .withColumn("difference", F.col("auc_a") - F.col("auc_b"))
        .withColumn("std_error", F.sqrt(F.col("_va") + F.col("_vb")))
        .select("model_a", "model_b", "auc_a", "auc_b", "difference", "std_error",
                (difference - z * error).alias("low"), (difference + z * error).alias("high"))
    )


def approx_roc_auc(df: DataFrame, label: str, score: str, group_cols=None, max_error: float = 0.005, buckets: int = 4096) -> DataFrame:
    """Area under the ROC curve within ``max_error`` of the exact value, from a score histogram.

    Pairs in the same bucket count one half, which errs by at most
    ``0.5 * sum(pos_b * neg_b) / (P * N)``; that bound is computed, and the groups whose
    bound exceeds ``max_error`` are computed exactly. Positive and negative counts are exact.
    """
    g = _g(group_cols)
    hist = label_counts(df, label, score, g, buckets).groupBy(*g, "b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    hist = hist.withColumn(
        "neg_before",
        F.coalesce(F.sum("bneg").over(Window.partitionBy(*g).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    out = hist.groupBy(*g).agg(
        F.sum("bpos").cast("long").alias("positives"), F.sum("bneg").cast("long").alias("negatives"),
        F.sum(F.col("bpos") * (F.col("neg_before") + 0.5 * F.col("bneg"))).alias("_area"),
        F.sum(F.col("bpos") * F.col("bneg")).alias("_tied"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives")
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    out = out.select(
        *g, "positives", "negatives",
        F.when(ok, F.col("_area") / pn).alias("auc"),
        F.when(ok, 0.5 * F.col("_tied") / pn).otherwise(F.lit(0.0)).alias("_bound"),
    )
    loose = out.where(F.col("_bound") > max_error)
    if loose.isEmpty():
        return out.drop("_bound")
    keys = loose.select(*[q(c).alias(f"_g{i}") for i, c in enumerate(g)])
    same = F.lit(True)
    for i, c in enumerate(g):
        same = same & q(c).eqNullSafe(F.col(f"_g{i}"))
    rows = df.join(keys, same, "left_semi") if g else df
    return out.where(F.col("_bound") <= max_error).drop("_bound").unionByName(roc_auc(rows, label, score, g).drop("variance"))


def log_loss(df: DataFrame, label: str, prob: str, group_cols=None, floor: float = -100.0) -> DataFrame:
    """Mean binary cross-entropy of probabilities, each log floored at ``floor``.

    Spark's ``ln(0)`` is null, which the floor replaces; rows with a null probability are
    left out.
    """
    p, y = q(prob), q(label)
    lp = F.greatest(F.coalesce(F.log(p), F.lit(floor)), F.lit(floor))
    l1p = F.greatest(F.coalesce(F.log(1 - p), F.lit(floor)), F.lit(floor))
    term = -(y * lp + (1 - y) * l1p)
    rows = df.filter(p.isNotNull())
    return rows.groupBy(*_g(group_cols)).agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("loss"))


def logsumexp(arr: Column) -> Column:
    m = F.array_max(arr)
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(df: DataFrame, logits: str, true_index: Column, group_cols=None) -> DataFrame:
    """Mean softmax cross-entropy and argmax accuracy of logit arrays; rows whose true
    index is null are left out."""
    a = q(logits)
    rows = df.withColumn("_ti", true_index).filter(F.col("_ti").isNotNull())
    a = F.col(logits)
    loss = logsumexp(a) - F.element_at(a, F.col("_ti") + 1)
    correct = (argmax_position(a) == F.col("_ti")).cast("double")
    return rows.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"), F.avg(correct).alias("accuracy")
    )


def logit_bce(z: Column, y: Column) -> Column:
    """Binary cross-entropy on a logit, in the overflow-free form."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def evaluate_logits(df: DataFrame, label: str, logit: str, group_cols=None, t: float = 0.0, strict: bool = False) -> DataFrame:
    """Row-weighted logit BCE and accuracy of ``logit >= t`` (``> t`` when strict).

    An empty input gives loss 0 and accuracy 0.
    """
    z, y = q(logit).cast("double"), q(label).cast("double")
    correct = (threshold(z, t, strict).cast("double") == y).cast("double")
    g = _g(group_cols)
    out = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg(logit_bce(z, y)), F.lit(0.0)).alias("loss"),
        F.coalesce(F.avg(correct), F.lit(0.0)).alias("accuracy"),
    )
    return out

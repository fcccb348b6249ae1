"""Exact model evaluation metrics and curves over scored rows.

Binary inputs have ``score`` (the positive class probability), ``is_positive`` and ``predicted_positive``.
Multiclass inputs have ``label_code``, ``pred_code`` and ``probabilities``. Regression inputs have ``label`` and
``prediction``. Rows are pre-aggregated by score and ranked in range slices to avoid a single-task global sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from coppice.functions.columns import finite, string_array_literal, total
from coppice.operators.ordered import (
    CumulativeAggregate,
    assign_range_slices,
    with_cumulative_aggregates,
)

MIN_PROBABILITY = 1e-15
THRESHOLD_STEPS = 20
MAX_CURVE_POINTS = 500


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def _precision_recall_f1() -> list[Column]:
    return [
        expr("try_divide(tp, tp + fp) AS precision_score"),
        expr("try_divide(tp, tp + fn) AS recall_score"),
        expr("try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score"),
    ]


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], rank_col: str, *aggs: Column
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and ``rank_col`` value, range-sliced from the highest value."""
    counts_df = scored_df.groupBy(*group_cols, (-col(rank_col)).alias("falling")).agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
        *aggs,
    )
    return assign_range_slices(counts_df, [*group_cols, "falling"])


def _aggregate_binary_stats(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, ``auc``, and log loss sums for positive and negative rows per group."""
    true_positives = expr("count_if(predicted_positive AND is_positive) AS hits")
    false_positives = expr(
        "count_if(predicted_positive AND NOT is_positive) AS false_alarms"
    )
    counts_df = _count_labels_by_score(
        scored_df, group_cols, "score", true_positives, false_positives
    )
    ranked_df = with_cumulative_aggregates(
        counts_df,
        group_cols,
        ["falling"],
        {"at_or_above": CumulativeAggregate("sum", col("positives"))},
    )
    positives = col("positives")
    negatives = col("negatives")
    score = -col("falling")
    mann_whitney_u = F.sum(negatives * (col("at_or_above") - positives / 2))
    return ranked_df.groupBy(*group_cols).agg(
        total("hits").alias("tp"),
        total("false_alarms").alias("fp"),
        total(negatives - col("false_alarms")).alias("tn"),
        total(positives - col("hits")).alias("fn"),
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.sum(positives * _negative_log_likelihood(score)).alias("positive_loss"),
        F.sum(negatives * _negative_log_likelihood(1 - score)).alias("negative_loss"),
        total(positives + negatives).alias("sample_rows"),
    )


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1, AUC (ties count as 0.5) and log loss per group."""
    return _aggregate_binary_stats(scored_df, group_cols).select(
        *group_cols,
        *("sample_rows", "tp", "fp", "tn", "fn"),
        expr("try_divide(tp + tn, sample_rows) AS accuracy"),
        expr("try_divide(fp + fn, sample_rows) AS error_rate"),
        *_precision_recall_f1(),
        "auc",
        expr("try_divide(positive_loss + negative_loss, sample_rows) AS log_loss"),
    )


def mean_auc(
    scored_df: DataFrame, group_cols: Sequence[str], subgroup_col: str
) -> DataFrame:
    """Compute each group's unweighted mean AUC across ``subgroup_col``. Does not require ``predicted_positive``."""
    stats_df = _aggregate_binary_stats(
        scored_df.withColumn("predicted_positive", lit(False)),
        [*group_cols, subgroup_col],
    )
    return stats_df.groupBy(*group_cols).agg(avg("auc").alias("auc"))


def multiclass_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, log loss, macro F1 and macro one-vs-rest AUC per group."""
    one_vs_rest_df = scored_df.select(
        *group_cols,
        "label_code",
        "pred_code",
        posexplode("probabilities").alias("code", "score"),
    )
    one_vs_rest_df = one_vs_rest_df.withColumns(
        {
            "is_positive": expr("label_code = code"),
            "predicted_positive": expr("pred_code = code"),
        }
    )
    return (
        _aggregate_binary_stats(one_vs_rest_df, [*group_cols, "code"])
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(max(sample_rows), 0) AS sample_rows"),
            expr("sum(tp) / max(sample_rows) AS accuracy"),
            expr("sum(fn) / max(sample_rows) AS error_rate"),
            expr("avg(coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)) AS macro_f1"),
            expr("avg(auc) AS macro_auc"),
            expr("sum(positive_loss) / max(sample_rows) AS log_loss"),
        )
    )


def regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, MAPE (non-zero labels only) and R squared (null for a constant label) per group."""
    label = col("label")
    error = col("prediction") - label
    mse = avg(error * error)
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("sample_rows"),
        count_if(label != 0).alias("mape_rows"),
        finite(sqrt(mse)).alias("rmse"),
        finite(avg(F.abs(error))).alias("mae"),
        finite(avg(F.abs(try_divide(error, label)))).alias("mape"),
        when(
            F.min(label) < F.max(label), finite(1 - try_divide(mse, var_pop(label)))
        ).alias("r2"),
    )


def confusion_counts(scored_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the confusion matrix as a ``row_count`` per (true, predicted) class pair, including zero counts."""
    num_classes = len(labels)
    zero_counts_df = scored_df.sparkSession.range(
        num_classes**2, numPartitions=1
    ).selectExpr(f"int(id DIV {num_classes})", f"int(id % {num_classes})", "0")
    pairs_df = scored_df.selectExpr(
        "label_code AS true_code", "pred_code", "1 AS row_count"
    ).union(zero_counts_df)
    label_names = string_array_literal(labels)
    return (
        pairs_df.groupBy("true_code", "pred_code")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            "true_code",
            "pred_code",
            label_names[col("true_code")].alias("true_label"),
            label_names[col("pred_code")].alias("pred_label"),
            "row_count",
        )
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at thresholds 0.05, 0.10, ... 0.95 in one aggregation."""

    def build_counts_sql(step: int) -> str:
        threshold = f"{step / THRESHOLD_STEPS}D"
        tp, fp = (
            f"count_if({predicate} AND score >= {threshold})"
            for predicate in ("is_positive", "NOT is_positive")
        )
        return f"struct({step} AS step_no, {threshold} AS threshold, {tp} AS tp, {fp} AS fp)"

    counts_df = scored_df.selectExpr(
        f"array({', '.join(build_counts_sql(step) for step in range(1, THRESHOLD_STEPS))}) AS steps",
        "count_if(is_positive) AS positives",
        "count_if(NOT is_positive) AS negatives",
    )
    steps_df = counts_df.selectExpr("inline(steps)", "positives", "negatives")
    confusion_df = steps_df.selectExpr(
        "step_no",
        "threshold",
        "tp",
        "fp",
        "negatives - fp AS tn",
        "positives - tp AS fn",
    )
    return confusion_df.select("*", *_precision_recall_f1())


def roc_points(scored_df: DataFrame, rank_col: str = "score") -> DataFrame:
    """Return the full ROC curve: point 0 at the origin, then one point per distinct ``rank_col`` value, descending."""
    counts_df = _count_labels_by_score(
        scored_df, [], rank_col, F.max("score").alias("threshold")
    )
    positives, negatives = counts_df.agg(total("positives"), total("negatives")).first()
    increments = {"point_no": lit(1), "tp": col("positives"), "fp": col("negatives")}
    points_df = with_cumulative_aggregates(
        counts_df,
        [],
        ["falling"],
        {name: CumulativeAggregate("sum", value) for name, value in increments.items()},
    )
    origin_df = scored_df.sparkSession.sql(
        "SELECT 0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp"
    )
    rates = {
        "tpr": try_divide("tp", lit(positives)),
        "fpr": try_divide("fp", lit(negatives)),
    }
    return origin_df.unionByName(points_df.select(*origin_df.columns)).withColumns(
        rates
    )


def downsample_roc_curve(
    points_df: DataFrame, max_points: int = MAX_CURVE_POINTS
) -> DataFrame:
    """Downsample a ROC curve of any size to at most ``max_points`` renumbered points, preserving its shape.

    The curve is divided into bins of equal length, and the first and last point of each bin are kept. This preserves
    both endpoints of the long straight segments caused by tied scores.
    """
    num_bins = (max_points - 1) // 2
    distance = (coalesce("tpr", lit(0.0)) + coalesce("fpr", lit(0.0))) / 2
    point = struct(*points_df.columns)
    endpoints_df = points_df.groupBy(ceil(distance * num_bins)).agg(
        array(F.min(point), F.max(point)).alias("ends")
    )
    sampled_df = endpoints_df.agg(
        sort_array(array_distinct(flatten(collect_list("ends")))).alias("kept")
    )
    indexed_df = sampled_df.select(
        posexplode("kept").alias("position", "point")
    ).select("position", "point.*")
    return indexed_df.withColumn("point_no", col("position").cast("bigint")).drop(
        "position"
    )

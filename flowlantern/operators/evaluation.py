"""Evaluation metrics for DataFrames with ``target``, ``prediction`` and ``attack_probability`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from flowlantern.functions.labels import ATTACK, BENIGN, CLASS_NAMES
from flowlantern.operators.joins import join_lookup
from flowlantern.operators.relational import add_running_totals, sum_aggregates
from flowlantern.workspace import checkpoint_dataframe

# The cells of the confusion matrix as (target, prediction).
CONFUSION_CELLS = {
    "tn": (BENIGN, BENIGN),
    "fp": (BENIGN, ATTACK),
    "fn": (ATTACK, BENIGN),
    "tp": (ATTACK, ATTACK),
}


def confusion_matrix(
    scored_df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix per group. The optional ``weight`` column holds each row's flow count."""
    flow_count = lit(1) if weight is None else col(weight)
    cells = {
        name: when(
            (col("target") == actual) & (col("prediction") == predicted), flow_count
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return (
        scored_df.withColumns(cells)
        .groupBy(*keys)
        .agg(*sum_aggregates(*CONFUSION_CELLS))
    )


def support(label: float) -> Column:
    """Return the number of flows in a confusion matrix whose actual class is ``label``."""
    return col("tp") + col("fn") if label == ATTACK else col("tn") + col("fp")


def flow_total() -> Column:
    """Return the total number of flows in a confusion matrix."""
    return support(BENIGN) + support(ATTACK)


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no flows."""
    return try_divide(col("tn") + col("tp"), flow_total()).alias("accuracy")


def error_rates() -> list[Column]:
    """Return the false positive and false negative rates. Each is null if its class has no flows."""
    return [
        try_divide("fp", support(BENIGN)).alias("false_positive_rate"),
        try_divide("fn", support(ATTACK)).alias("false_negative_rate"),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _correct_count(label: float) -> Column:
    return col("tp" if label == ATTACK else "tn")


def precision(label: float) -> Column:
    """Return the precision for a class, or 0 if the class is never predicted."""
    return _safe_divide(
        _correct_count(label),
        _correct_count(label) + col("fp" if label == ATTACK else "fn"),
    )


def recall(label: float) -> Column:
    """Return the recall for a class, or 0 if the class has no flows."""
    return _safe_divide(_correct_count(label), support(label))


def f1(label: float = ATTACK) -> Column:
    """Return the harmonic mean of a class's precision and recall, or 0 if it is undefined."""
    return _safe_divide(
        2 * _correct_count(label), 2 * _correct_count(label) + col("fp") + col("fn")
    )


def _support_weighted_average(benign_score: Column, attack_score: Column) -> Column:
    return _safe_divide(
        benign_score * support(BENIGN) + attack_score * support(ATTACK), flow_total()
    )


def weighted_f1() -> Column:
    """Return the average F1 score of both classes, weighted by support."""
    return _support_weighted_average(f1(BENIGN), f1(ATTACK)).alias("weighted_f1")


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    scorers = {"precision_score": precision, "recall_score": recall, "f1_score": f1}

    def build_row(
        row_name: str, values: Sequence[Column], flow_count: Column
    ) -> Column:
        score_columns = (
            value.alias(name) for name, value in zip(scorers, values, strict=True)
        )
        return struct(
            lit(row_name).alias("report_row"),
            *score_columns,
            flow_count.alias("support"),
        )

    benign_scores, attack_scores = (
        [scorer(label) for scorer in scorers.values()] for label in (BENIGN, ATTACK)
    )
    score_pairs = list(zip(benign_scores, attack_scores, strict=True))
    report_rows = array(
        build_row(CLASS_NAMES[BENIGN], benign_scores, support(BENIGN)),
        build_row(CLASS_NAMES[ATTACK], attack_scores, support(ATTACK)),
        build_row(
            "macro avg",
            [(benign + attack) / 2 for benign, attack in score_pairs],
            flow_total(),
        ),
        build_row(
            "weighted avg",
            [_support_weighted_average(*pair) for pair in score_pairs],
            flow_total(),
        ),
    )
    return confusion_df.select(inline(report_rows))


def _count_by_score(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the attack and benign flows at each distinct attack probability."""
    return scored_df.groupBy(*keys, "attack_probability").agg(
        count_if(col("target") == ATTACK).alias("attacks"),
        count_if(col("target") == BENIGN).alias("benign"),
    )


def _with_benign_rank(
    score_counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``outranks``, the number of benign flows with a lower score (ties count as half), and the benign total."""
    cumulative_df = add_running_totals(
        score_counts_df, ["attack_probability"], {"outranks": col("benign")}, keys
    )
    return cumulative_df.withColumn("outranks", col("outranks") - col("benign") / 2)


def roc_auc(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ROC AUC per group: the probability that an attack scores higher than a benign flow."""
    attack_count = F.sum("attacks")
    benign_count = F.sum("benign")
    return (
        _with_benign_rank(_count_by_score(scored_df, keys), keys)
        .groupBy(*keys)
        .agg(
            attack_count.alias("attack_rows"),
            benign_count.alias("benign_rows"),
            try_divide(
                F.sum(col("attacks") * col("outranks")),
                attack_count.cast("double") * benign_count,
            ).alias("auc"),
        )
    )


def auc_by_attack(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each attack ``label`` against all benign flows.

    Benign flows are ranked once for all labels, which makes the exact AUC as cheap as a sketch-based estimate.
    """
    per_label_df = checkpoint_dataframe(_count_by_score(scored_df, ["label"]))
    ranks_df = _with_benign_rank(
        per_label_df.groupBy("attack_probability").agg(*sum_aggregates("benign"))
    ).drop("benign")
    attack_count = F.sum("attacks")
    benign_count = F.max("outranks_total")
    u_statistic = F.sum(col("attacks") * col("outranks"))
    return (
        join_lookup(
            per_label_df.filter(col("attacks") > 0),
            ranks_df,
            ["attack_probability"],
            spread_by="label",
        )
        .groupBy("label")
        .agg(
            attack_count.alias("attack_rows"),
            benign_count.alias("benign_rows"),
            try_divide(u_statistic, attack_count.cast("double") * benign_count).alias(
                "auc"
            ),
        )
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute true positives, false positives and error rates with each distinct score as an inclusive threshold."""
    measures = {"threshold_no": lit(1), "tp": col("attacks"), "fp": col("benign")}
    return (
        add_running_totals(
            _count_by_score(scored_df), [desc("attack_probability")], measures
        )
        .withColumns(
            {"fn": col("tp_total") - col("tp"), "tn": col("fp_total") - col("fp")}
        )
        .select(
            "threshold_no",
            col("attack_probability").alias("threshold"),
            "tp",
            "fp",
            *error_rates(),
        )
    )

"""Label normalization, binary target encoding and probability thresholding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when

BENIGN = 0.0
ATTACK = 1.0
CLASS_NAMES = {BENIGN: "Benign", ATTACK: "Attack"}
DECISION_THRESHOLD = 0.5


def normalize_label(label: Column) -> Column:
    """Normalize the older flow meters' ``BENIGN`` to ``Benign``, leaving other labels unchanged."""
    return when(label == "BENIGN", CLASS_NAMES[BENIGN]).otherwise(label)


def target(label_col: str = "label") -> Column:
    """Encode benign labels as 0, ignoring case and padding, and all others as 1. Unknown labels count as attacks."""
    return (
        when(trim(label_col).rlike(r"(?i)\Abenign\z"), BENIGN)
        .otherwise(ATTACK)
        .alias("target")
    )


def predict_class(probability_col: str = "attack_probability") -> Column:
    """Return 1 if the attack probability exceeds ``DECISION_THRESHOLD``, otherwise 0."""
    return (
        (col(probability_col) > DECISION_THRESHOLD).cast("double").alias("prediction")
    )

"""The model interface used by the scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class ModelNotFoundError(LookupError):
    """Raised when the requested model does not exist."""


class Classifier(Protocol):
    """A fitted model that classifies flows as attack or benign in batch and streaming DataFrames."""

    name: str
    features: Sequence[str]

    def score(self, flows: DataFrame, keep_scaled: bool = False) -> DataFrame:
        """Add ``attack_probability`` and ``prediction``, plus ``scaled_features`` if ``keep_scaled`` is set.

        Null and NaN features are treated as 0, infinities are preserved, and no rows are dropped. Fails fast if
        ``flows`` is missing any of the model's features.
        """

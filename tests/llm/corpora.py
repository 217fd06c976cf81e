"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Column names that the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = "document row rows block salt rank size index place content length score window group found others".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiobdgkmr")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_rows() -> list[Row]:
    """Return rows covering null, blank and very long texts, a duplicate row, and duplicate or null IDs."""
    duplicate_text = random_text(901, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "ÄÖ Straße İstanbul 漢字テスト 🙂🙂 a b\x00c\x1f é"),
        (9005, random_text(902, 40_000)),
        (9006, "x" * 20_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, f"{random_text(903, 30)} {duplicate_text}"),
        (9008, random_text(903, 30)),
        (None, duplicate_text),
        (None, random_text(904, 30)),
        (None, None),
        (-5, "one"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a sentinel column for each name in ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}, schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the sentinel columns are unchanged, then return ``columns`` as sorted rows."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_null_safe(tuple(row[name] for name in columns) for row in rows)


def sort_null_safe(rows) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())

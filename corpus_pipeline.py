"""Turn raw documents into training token ids: filter toxic text, deduplicate, decontaminate, then tokenize.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. TABLES is a folder with ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from flowlantern.llm.bpe import encode_documents
from flowlantern.llm.decontamination import WINDOW_TOKENS, flag_contamination
from flowlantern.llm.jaccard_join import drop_near_duplicates
from flowlantern.llm.line_dedup import remove_repeated_lines
from flowlantern.llm.queries import BOILERPLATE_FROM, TOXIC_FROM, read_table
from flowlantern.llm.toxicity import train_toxicity_model, score_toxicity
from flowlantern.session import build_session
from flowlantern.workspace import IntermediateTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop any it flags. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _pack_metadata(docs),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )
    is_toxic = (col("toxicity") >= TOXIC_FROM) & (coalesce("text", lit("")) != "")
    return _unpack_metadata(scored_df.filter(~is_toxic), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and update ``n_chars``. Drop documents this leaves blank."""
    has_removed_lines = col("n_removed_lines") > 0
    deduped_df = remove_repeated_lines(
        _pack_metadata(docs), boilerplate_from=BOILERPLATE_FROM
    )
    retained_df = deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(has_removed_lines, length).otherwise(col("others.n_chars"))
        retained_df = retained_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata(retained_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units.

    Line deduplication may leave only the ends of an item's later copies, so those count as a match, as does a
    single verbatim token window.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(
        _pack_metadata(docs),
        benchmark_df,
        verbatim_tokens=WINDOW_TOKENS,
        match_ends=True,
    )
    return _unpack_metadata(flagged_df.filter(~col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Encoding is lossless; a null text has no tokens."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    intermediates = IntermediateTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for _, stage in STAGES:
        docs = intermediates.store(stage(spark, docs, sf_dir))
        intermediates.release(*previous_dfs)
        previous_dfs = [docs]
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    metadata_cols = [
        docs[index] for index, name in enumerate(docs.columns) if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("others"))


def _unpack_metadata(df: DataFrame, source_df: DataFrame) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in source_df.columns
        )
    )


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), tables).write.parquet(output)

"""Corpus queries over a directory of Parquet tables. Each query is a function of ``(spark, folder)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``<name>.parquet``.
Queries that train a model hold out some documents by id, so their results can also be used to evaluate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from flowlantern.llm.bpe import decode_documents, encode_documents
from flowlantern.llm.decontamination import flag_contamination
from flowlantern.llm.jaccard_join import near_duplicates
from flowlantern.llm.language_id import identify_languages, train_language_profiles
from flowlantern.llm.line_dedup import remove_repeated_lines
from flowlantern.llm.pitman_yor import score_documents
from flowlantern.llm.substring_dedup import remove_repeated_substrings
from flowlantern.llm.token_store import write_token_store
from flowlantern.llm.top_k_search import build_index, quantise, search
from flowlantern.llm.toxicity import train_toxicity_model, score_toxicity
from flowlantern.workspace import make_work_folder

TOXIC_FROM = 0.5
QUERY_EVERY = 50
# A line that appears in at least this many documents is boilerplate, regardless of its length.
BOILERPLATE_FROM = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a model trained on 90% of the documents."""
    return score_documents(_read_texts(spark, folder), _assign_fold(10) != 0).select(
        "doc_id",
        (_assign_fold(10) == 0).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        _read_texts(spark, folder), train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document, and report their positions."""
    return remove_repeated_lines(
        _read_texts(spark, folder), boilerplate_from=BOILERPLATE_FROM
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return decode_documents(encode_documents(_read_texts(spark, folder))).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 80% of the labels."""
    docs = _read_texts(spark, folder)
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and number of links in the near-duplicate graph."""
    return near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read them back and return each one's offset and checksum."""
    store = write_token_store(
        _read_texts(spark, folder), make_work_folder(spark, "tokens")
    )
    return store.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches by inner product for each embedding whose id is a multiple of ``QUERY_EVERY``."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_EVERY == 0), k=5
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining content."""
    return remove_repeated_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(folds: int) -> Column:
    """Hash ``doc_id`` to a fold. A null id gives a null fold, so it is in neither the training nor the held-out set."""
    return crc32(col("doc_id").cast("string")) % folds

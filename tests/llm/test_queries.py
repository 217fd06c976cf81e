"""End-to-end tests for the named corpus queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit

import corpus_pipeline
from flowlantern.llm import queries, queries_sql
from flowlantern.llm.__main__ import main
from flowlantern.llm.bpe import decode_documents
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import documents, sort_null_safe, random_text, collect_results
from tests.llm.test_bpe import library_ids
from tests.llm.test_substring_dedup import brute_force


@pytest.mark.parametrize("name", ["near_duplicate_groups", "best_inner_products"])
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )


def test_token_digests_match_reference_tokenizer(spark, small_folder):
    expected_encoded = []
    expected_stored = []
    offset = 0
    for doc_id, text in sorted(
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = library_ids(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected_encoded.append((doc_id, len(token_ids), *digests))
        expected_stored.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 0], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert_same_rows(queries.token_round_trip(spark, small_folder), expected_encoded)
    assert_same_rows(queries.stored_tokens(spark, small_folder), expected_stored)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, folder):
    held_out_df = queries.language_model_scores(spark, folder).filter("held_out")
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0


def test_language_id_accuracy_on_held_out_texts(spark, folder):
    joined_df = queries.document_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        joined_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_texts(spark, folder):
    joined_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        joined_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_cli_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder, tmp_path
):
    main(["benchmark_contamination", folder, str(tmp_path)])
    expected_sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d"
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("doc_id", "contaminated"),
        run_sql(expected_sql, folder),
    )


def test_substring_dedup_digests_match_brute_force(spark, small_folder):
    reference_rows = brute_force(
        collect_rows(run_sql("SELECT doc_id, text FROM documents", small_folder)), 50
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(text).hexdigest())
        for *counts, spans, text in reference_rows
    ]
    assert_same_rows(queries.deduplicated_substrings(spark, small_folder), expected)


def write_tables(spark, data_dir, rows, labels, items) -> str:
    extra_cols = {
        "n_chars": length("text").cast("long"),
        "toxicity": lit("mine"),
        "contaminated": lit("mine"),
    }
    documents(spark, rows).withColumns(extra_cols).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [(i, random_text(i, 70)) for i in range(40)]
    item = random_text(500, 30)
    footer = random_text(501, 9)
    # The toxic examples are synthetic test data.
    toxic = [(100 + i, f"{random_text(100 + i, 70)} idiot") for i in range(12)]
    retained = [
        *clean,
        (50, None),
        (51, ""),
        (None, random_text(52, 9)),
        (53, random_text(53, 30_000)),
        (60, f"first\n{footer}"),
    ]
    dropped = [
        (120, "what an 1d10t"),
        clean[0],
        (70, clean[1][1]),
        (71, f"{clean[2][1]} more"),
        (80, f"see {item}"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*retained, *toxic, *dropped, (61, f"second\n{footer}")],
        labels,
        [(1, item)],
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir))
    expected = [
        (doc_id, text or "", None if text is None else len(text), "mine", "mine")
        for doc_id, text in [*retained, (61, "second")]
    ]
    assert collect_results(
        decoded_df, "doc_id", "decoded", "n_chars", "toxicity", "contaminated"
    ) == sort_null_safe(expected)


def test_pipeline_drops_contaminated_documents_even_if_line_dedup_removes_middle_line(
    spark, tmp_path
):
    clean = [(i, random_text(i, 70)) for i in range(5)]
    items = [
        (
            n,
            f"{random_text(500 + n, 6)}\n{random_text(600 + n, 29)}\n{random_text(700 + n, n)}",
        )
        for n in (3, 8, 13)
    ]
    contaminated = [
        (doc_id, f"{random_text(doc_id, 60)} {item} {random_text(100 + doc_id, 60)}")
        for doc_id, (_, item) in enumerate(2 * items, 10)
    ]
    contaminated.append((20, f"{random_text(20, 60)} {items[1][1].splitlines()[-1]}"))
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, *contaminated],
        [(doc_id, 0) for doc_id, _ in clean],
        items,
    )
    assert (
        collect_results(
            decode_documents(corpus_pipeline.run(spark, data_dir)), "doc_id", "decoded"
        )
        == clean
    )


@pytest.mark.parametrize("as_stage", [False, True])
def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path, as_stage):
    rows = [(i, f"{random_text(i, 9)}\nRead more.") for i in range(12)]
    data_dir = write_tables(spark, tmp_path, rows, [], [])
    if as_stage:
        deduped_df = corpus_pipeline.drop_repeated_lines(
            spark, queries.read_table(spark, data_dir, "documents"), data_dir
        )
    else:
        deduped_df = queries.deduplicated_lines(spark, data_dir)
    assert [row.doc_id for row in deduped_df.collect() if "Read more." in row.text] == [
        0
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )

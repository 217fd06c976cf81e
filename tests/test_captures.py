"""Test reading and cleaning raw captures. All lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring_index

from flowlantern.catalog import CATALOG
from flowlantern.functions.features import unpack_features
from flowlantern.functions.numbers import cast_number, is_safe_to_cast, parse_number
from flowlantern.jobs.cleaning import (
    CleanStore,
    clean_folder,
    clean_into_store,
    get_current_deliveries,
    upsert_deliveries,
)
from flowlantern.operators.captures import parse_raw_flows
from flowlantern.operators.cleaning import clean_flows, cleaning_funnel, rejected_lines
from flowlantern.sources.csv_captures import read_captures
from flowlantern.workspace import create_small_dataframe
from tests.building import INF, captures
from tests.comparing import assert_same_rows, collect_rows
from tests.settings import spark_settings

LINES = [
    "\N{BYTE ORDER MARK} Destination Port, Flow Duration,Flow Byts/s,Protocol,Flow Bytes/s, Label",
    "80,5,0,tcp,ignored,BENIGN",
    "443,5.0,-0,tcp,,Benign",
    "80,5,0,udp,1,BENIGN",
    "80,inf,n/a,tcp,1,DoS",
    "80,1,-Infinity,tcp,1,DoS",
    "80,1,2,tcp,1,",
    "80,1,2,tcp",
    "",
    "80,1,2,tcp,1, benign",
]
EXPECTED_CLEAN_ROWS = [
    (5.0, 0.0, "Benign", "tcp"),
    (5.0, 0.0, "Benign", "udp"),
    (1.0, 2.0, " benign", "tcp"),
]
COMPARED_COLUMNS = ["flow_duration", "flow_bytes_s", "label", "extras.Protocol"]


def write_csv(path: Path, lines: list[str], end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def test_builtin_catalog_matches_stored_catalog(tables):
    def normalize_catalog(catalog):
        return [
            (feature.column, feature.name, sorted(feature.aliases))
            for feature in catalog
        ]

    assert normalize_catalog(CATALOG) == normalize_catalog(tables.catalog)


def test_parse_number_accepts_only_decimal_and_infinity_literals(spark):
    valid_cases = {
        " +5e-1 ": 0.5,
        ".5": 0.5,
        "-5.": -5.0,
        "INF": INF,
        "-Infinity": -INF,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "n/a",
            "1f",
            "1d",
            "0x1p3",
            "1 2",
            "\t5",
            "1_0",
            "٣",
            "e5",
            "infinit",
        ]
    )
    cells_df = create_small_dataframe(
        spark, [[cell] for cell in valid_cases | invalid_cases], {"cell": "string"}
    )
    assert (
        dict(collect_rows(cells_df.select("cell", parse_number(col("cell")))))
        == valid_cases | invalid_cases
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"019.eE+- \tfdxp", "inf", "NaN", "inity"]), max_size=5
        ),
        min_size=100,
    )
)
def test_fast_cast_matches_strict_parser_when_safe_to_cast(spark, token_lists):
    cell = col("cell")
    cells_df = create_small_dataframe(
        spark, [["".join(tokens)] for tokens in token_lists], {"cell": "string"}
    ).filter(is_safe_to_cast(cell))
    assert (
        cells_df.filter(~cast_number(cell).eqNullSafe(parse_number(cell))).collect()
        == []
    )


def test_parsing_handles_header_aliases_and_any_column_order(spark):
    raw_captures = captures(
        spark,
        {
            "x/long.csv": [
                " Total Length of Fwd Packets,Init_Win_bytes_forward, Label",
                "1,2,DoS",
            ],
            "y/short.CSV": [
                "Label,Init Fwd Win Byts,Dst Port,TotLen Fwd Pkts",
                "DoS,2,80,1",
            ],
        },
    )
    columns = [
        "source_file",
        "fwd_packets_length_total",
        "init_fwd_win_bytes",
        "idle_max",
        "label",
    ]
    expected = [("long", 1.0, 2.0, None, "DoS"), ("short.CSV", 1.0, 2.0, None, "DoS")]
    assert_same_rows(
        unpack_features(parse_raw_flows(raw_captures)).select(*columns), expected
    )


def test_cleaning_deduplicates_per_capture_keeping_first_line(spark):
    clean_df = unpack_features(
        clean_flows(captures(spark, {"a.csv": LINES, "b.csv": LINES[:3]}))
    )
    expected = [
        (line_id, *row)
        for line_id, row in zip(
            [101, 103, 109, 201],
            [*EXPECTED_CLEAN_ROWS, EXPECTED_CLEAN_ROWS[0]],
            strict=True,
        )
    ]
    assert_same_rows(clean_df.select("line_id", *COMPARED_COLUMNS), expected)


def test_funnel_counts_every_step_and_includes_empty_captures(spark):
    funnel_df = cleaning_funnel(
        captures(spark, {"a.csv": LINES, "empty.csv": ["Label"]})
    )
    assert_same_rows(funnel_df, [(1, 6, 4, 9, 7, 4, 3, 1), (2, 1, 1, 0, 0, 0, 0, 0)])


@pytest.mark.usefixtures("no_broadcasts")
def test_rejected_lines_report_first_matching_reason(spark):
    rejected_df = rejected_lines(captures(spark, {"a.csv": [*LINES, None]}))
    expected = [
        (102, 1, "duplicate", None, 101, LINES[2]),
        (104, 1, "missing", "Flow Bytes/s", None, LINES[4]),
        (105, 1, "infinite", "Flow Bytes/s", None, LINES[5]),
        (106, 1, "missing", "Label", None, LINES[6]),
        (107, 1, "malformed", None, None, LINES[7]),
        (108, 1, "malformed", None, None, ""),
        (110, 1, "malformed", None, None, None),
    ]
    assert_same_rows(rejected_df, expected)


def test_csv_lines_are_numbered_across_splits_and_in_compressed_files(spark, tmp_path):
    lines = ["Flow Duration", *map(str, range(2, 3_000))]
    write_csv(tmp_path / "dépôt a+b/100%.csv", lines, end="\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        raw_captures = read_captures(spark, str(tmp_path), pattern="*.{csv,csv.gz}")
    headers_df = raw_captures.files.select(
        substring_index("file_path", f"{tmp_path}/", -1), "header_line"
    )
    assert_same_rows(
        headers_df, [("dépôt a+b/100%.csv", lines[0]), ("packed.csv.gz", lines[0])]
    )
    assert_same_rows(
        raw_captures.lines.select("line_id", "line_text"),
        [(int(text), text) for text in lines[1:]] * 2,
    )


def test_modified_after_skips_older_csv_files(spark, tmp_path):
    write_csv(tmp_path / "old.csv", ["Label", "old"])
    write_csv(tmp_path / "new.csv", ["Label", "new"])
    os.utime(tmp_path / "old.csv", (1, 1))
    assert collect_rows(
        read_captures(spark, str(tmp_path), modified_after=10**7).lines.select(
            "line_text"
        )
    ) == [("new",)]


@pytest.mark.parametrize("narrow", [False, True])
def test_rerun_overwrites_each_partition_even_with_empty_result(
    spark, tmp_path, narrow
):
    store = CleanStore(str(tmp_path / "clean"), narrow=narrow)
    write_csv(tmp_path / "csv/one/same.csv", LINES)
    write_csv(tmp_path / "csv/two/deep/same.csv", LINES)
    funnel_df = clean_folder(
        spark, str(tmp_path / "csv"), store, str(tmp_path / "rejected")
    )
    assert collect_rows(funnel_df.select("kept_lines")) == [(3,), (3,)]
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 12
    assert_same_rows(
        store.read(spark).select(*COMPARED_COLUMNS), EXPECTED_CLEAN_ROWS * 2
    )

    write_csv(tmp_path / "csv/one/same.csv", LINES[:1])
    clean_folder(spark, str(tmp_path / "csv"), store)
    assert len(list((tmp_path / "clean").glob("output=same-*"))) == 2
    assert_same_rows(store.read(spark).select(*COMPARED_COLUMNS), EXPECTED_CLEAN_ROWS)


def test_deduplicates_before_downcasting_to_preserve_distinct_rows(spark, tmp_path):
    near_duplicates = captures(
        spark, {"a.csv": ["Idle Max,Idle Min", "0.1,300", "0.100000000001,300"]}
    )
    clean_into_store(near_duplicates, CleanStore(str(tmp_path), narrow=True))
    (part_file,) = tmp_path.glob("output=*/flows/*.parquet")
    written = pq.ParquetFile(part_file).read()
    assert (len(written), written["idle_max"].type, written["idle_min"].type) == (
        2,
        pa.float32(),
        pa.int16(),
    )


def test_upsert_replaces_only_redelivered_source_file(spark, tmp_path):
    store = CleanStore(str(tmp_path))
    all_captures = captures(
        spark, {"a.csv": LINES, "b.csv": LINES, "redo/a.csv": ["Label", "DoS"]}
    )
    initial_captures = replace(
        all_captures, files=all_captures.files.filter("capture_id < 3")
    )
    upsert_deliveries(initial_captures, store)
    unaffected_paths = set(tmp_path.glob("output=b-*/*"))
    upsert_deliveries(all_captures, store)
    assert set(tmp_path.glob("output=b-*/*")) == unaffected_paths

    paths_before_replay = set(tmp_path.rglob("*"))
    upsert_deliveries(all_captures, store)
    upsert_deliveries(initial_captures, store)
    assert set(tmp_path.rglob("*")) == paths_before_replay
    assert_same_rows(
        store.read(spark).groupBy("source_file", "capture_id").count(),
        [("a", 3, 1), ("b", 2, 3)],
    )
    assert_same_rows(
        get_current_deliveries(spark, store).select("source_file", "capture_id"),
        [("a", 3), ("b", 2)],
    )

"""Tests for keyed tables, batch logs, flow files and the shared folder."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, input_file_name, monotonically_increasing_id

from flowlantern import workspace
from flowlantern.catalog import FEATURES
from flowlantern.operators.timeseries import PANELS
from flowlantern.schema import MissingColumnsError
from flowlantern.sources import files, narrowed_files, stores
from flowlantern.sources.flow_files import (
    FlowFiles,
    build_output_name,
    read_flow_files,
    read_flows,
)
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.stores import BatchLog, KeyedTable
from flowlantern.workspace import create_small_dataframe
from tests.building import INF, NAN, at, make_point, points
from tests.comparing import assert_same_rows, collect_rows

COLUMN_TYPES = {"day": "bigint", "name": "string", "value": "string"}


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    keyed_table = KeyedTable(
        str(tmp_path / "table"), COLUMN_TYPES, ["day", "name"], col("day")
    )
    keyed_table.upsert(
        create_small_dataframe(
            spark, [(1, "a", "old"), (1, None, "old"), (2, "a", "old")], COLUMN_TYPES
        )
    )
    return keyed_table


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = set(Path(table.path).glob("part=2/*"))
    table.upsert(
        create_small_dataframe(spark, [(1, None, "new"), (3, "a", "new")], COLUMN_TYPES)
    )
    assert_same_rows(
        table.read(spark),
        [(1, "a", "old"), (1, None, "new"), (2, "a", "old"), (3, "a", "new")],
    )
    assert set(Path(table.path).glob("part=2/*")) == unaffected_files


@pytest.mark.parametrize("moves_done", [None, 0, 1])
def test_crash_during_partition_swap_loses_no_rows(
    spark, table, monkeypatch, moves_done
):
    move_files = files.move_files
    move_counter = itertools.count()

    def crash_after_clearing(*_):
        for file in Path(table.path).glob("part=1/*"):
            file.unlink()
        raise OSError("made-up crash")

    def crash_while_moving(*args):
        if next(move_counter) == moves_done:
            raise OSError("made-up crash")
        move_files(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "move_files", crash_while_moving)
        if moves_done is None:
            patch.setattr(stores, "side_by_side", crash_after_clearing)
        table.upsert(
            create_small_dataframe(
                spark, [(1, "b", "new"), (2, "b", "new")], COLUMN_TYPES
            )
        )
    table.upsert(create_small_dataframe(spark, [(1, "b", "new")], COLUMN_TYPES))
    expected = [
        (1, "a", "old"),
        (1, None, "old"),
        (1, "b", "new"),
        (2, "a", "old"),
        (2, "b", "new"),
    ]
    assert_same_rows(table.read(spark), expected)


def test_upsert_leaves_no_duplicate_rows_on_disk(spark, table):
    table.upsert(create_small_dataframe(spark, [(1, "b", "new")], COLUMN_TYPES))
    assert (
        sum(
            pq.ParquetFile(file).metadata.num_rows
            for file in Path(table.path).rglob("*.parquet")
        )
        == 4
    )


def test_merge_and_panel_query_prune_old_partitions(spark, tmp_path, capsys):
    store = MetricStore(str(tmp_path / "points"))
    store.merge_latest(
        points(spark, *(make_point(2_000 * hour, 3_600 * hour) for hour in range(12)))
    )
    for partition_dir in sorted(tmp_path.glob("points/part=*"))[:-3]:
        for file in partition_dir.glob("*.parquet"):
            file.write_text("corrupted on purpose, so that reading it would fail")
    store.merge_latest(
        points(
            spark,
            make_point(18_000, 39_610, total_flows=7),
            make_point(22_001, 39_620, total_flows=8),
        )
    )
    series_df = store.panel(spark, PANELS["total_flows"])
    assert collect_rows(series_df.dropna()) == [
        (at(39_600), 1),
        (at(39_610), 7),
        (at(39_620), 8),
    ]
    series_df.explain("formatted")
    assert "PartitionFilters: [" in capsys.readouterr().out


def test_compaction_tolerates_interruption_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    column_types = {"id": "bigint", "time": "timestamp"}
    log = BatchLog(str(tmp_path / "log"), column_types)
    rows = [(i, at(1_000 * i), i) for i in range(6)]
    for row in rows[:5]:
        log.append(create_small_dataframe(spark, [row], column_types), row[2])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stores, "no_rows", None)
        log.compact(spark, "id", "time")
    assert_same_rows(log.read(spark), rows[:5])
    log.compact(spark, "id", "time")
    for row in rows[4:]:
        log.append(create_small_dataframe(spark, [row], column_types), row[2])
    for _ in range(2):
        assert_same_rows(log.read(spark), rows)
        log.compact(spark, "id", "time")
    assert log.read(spark).select(input_file_name()).distinct().count() == 2
    assert not list(tmp_path.glob("log/**/*.parquet"))


def test_older_point_does_not_overwrite_newer_point_or_fill_its_nulls(spark, tmp_path):
    store = MetricStore(str(tmp_path / "points"))
    assert store.read(spark).collect() == []
    store.merge_latest(
        points(spark, make_point(1, 5), make_point(1, 9, syn_flags=None))
    )
    store.merge_latest(points(spark, make_point(1, 7), make_point(-1, 0)))
    stored_df = store.read(spark).select("batch_id", "point_time", "syn_flags")
    assert_same_rows(stored_df, [(1, at(9), None), (-1, at(0), 1)])


def test_replayed_batch_moves_to_new_partition_even_if_old_one_becomes_empty(
    spark, tmp_path
):
    store = MetricStore(str(tmp_path / "points"))
    store.merge_latest(points(spark, make_point(1, 0), make_point(2, 3_600)))
    original_files = set(tmp_path.glob("points/part=*/*.parquet"))
    store.merge_latest(points(spark, make_point(1, 7_200)))
    assert_same_rows(
        store.read(spark).select("batch_id", "point_time"),
        [(1, at(7_200)), (2, at(3_600))],
    )
    assert sum(file.exists() for file in original_files) == 1


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(str(tmp_path), {"id": "bigint"})
    for batch_id in (0, 1, 1):
        log.append(spark.range(1), batch_id)
    assert_same_rows(log.read(spark), [(0, 0), (0, 1)])


def test_downcast_part_files_are_correct_after_task_retries(
    spark, tmp_path, monkeypatch
):
    write_part = narrowed_files._write_part

    def write_then_fail_first_attempt(*args):
        result = write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return result

    monkeypatch.setattr(narrowed_files, "_write_part", write_then_fail_first_attempt)
    values_by_type = {
        pa.int8(): [-128.0, None],
        pa.int16(): [128.0],
        pa.int32(): [-(2.0**31)],
        pa.int64(): [2.0**62] * 20,
        pa.float32(): [0.5, NAN, -INF],
        pa.float64(): [1e39],
    }
    rows = [
        (str(dtype), value)
        for dtype in values_by_type
        for value in values_by_type[dtype]
    ]
    flow_id_col = monotonically_increasing_id().alias("flow_id")
    flows_df = create_small_dataframe(
        spark, rows, {"kind": "string", "x": "double"}
    ).select("*", flow_id_col, build_output_name("kind"))
    root = tmp_path / "dé pôt"
    rows_written = narrowed_files.write_narrowed_outputs(
        flows_df, str(root), ["x"], part_rows=8
    )
    parts = [pq.ParquetFile(path).read() for path in root.rglob("*.parquet")]
    assert rows_written == len(rows) and len(parts) > len(values_by_type)
    assert all(str(part["x"].type) == part["kind"][0].as_py() for part in parts)
    assert_same_rows(read_flow_files(spark, str(root), ["x"]).select("kind", "x"), rows)


def test_external_files_get_normalized_column_names_and_stable_ids(spark, tmp_path):
    (tmp_path / "deep [1]").mkdir()
    first_file_data = {
        " Flow Byts/s": pa.array([1, 2], pa.int64()),
        "Label": pa.array(["BENIGN", "DoS"]).dictionary_encode(),
    }
    pq.write_table(pa.table(first_file_data), tmp_path / "deep [1]/mön day+1.parquet")
    original_ids = set(
        collect_rows(read_flows(spark, str(tmp_path), fill=True).select("flow_id"))
    )
    pq.write_table(
        pa.table({"Flow Bytes/s": pa.array([0.5], pa.float32())}),
        tmp_path / "b.parquet",
    )
    flows_df = read_flows(spark, str(tmp_path), fill=True)
    expected = [
        ("mön day+1", 1.0, "BENIGN"),
        ("mön day+1", 2.0, "DoS"),
        ("b", 0.5, None),
    ]
    assert_same_rows(flows_df.select("source_file", "flow_bytes_s", "label"), expected)
    assert len(original_ids) == 2 and original_ids < set(
        collect_rows(flows_df.select("flow_id"))
    )


def test_read_flows_raises_when_folder_has_no_flow_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_flows(spark, str(tmp_path))


def test_missing_feature_error_names_file_and_column(spark, tmp_path):
    pq.write_table(pa.table(dict.fromkeys(FEATURES, [1.0])), tmp_path / "whole.parquet")
    pq.write_table(
        pa.table(dict.fromkeys(FEATURES[1:], [1.0])), tmp_path / "cut.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match=rf"cut.parquet lacks 1 column\(s\): {FEATURES[0]}"
    ):
        read_flows(spark, str(tmp_path))
    assert collect_rows(
        FlowFiles(spark, str(tmp_path)).read(FEATURES).select("source_file")
    ) == [("whole",)]


def test_many_files_with_different_schemas_read_as_one_table(spark, tmp_path):
    for file_index in range(200):
        columns = {
            name: [file_index if file_index >> bit & 1 else float(file_index)] * 3
            for bit, name in enumerate(FEATURES[:8])
        }
        shuffled_columns = dict(
            random.Random(file_index).sample(list(columns.items()), 8)
        )
        pq.write_table(
            pa.table(shuffled_columns),
            tmp_path / f"{file_index}.parquet",
            row_group_size=2,
        )
    flows_df = read_flows(spark, str(tmp_path), fill=True)
    assert_same_rows(
        flows_df.select("source_file", *FEATURES[:8]),
        [(str(n), *[float(n)] * 8) for n in range(200)] * 3,
    )
    assert flows_df.select("flow_id").distinct().count() == 600


def test_materialize_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for row_count in (3, 2):
        assert (
            workspace.materialize_to_parquet(
                spark.range(row_count), str(tmp_path / "table")
            ).count()
            == row_count
        )
    for invalid_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            workspace.materialize_to_parquet(spark.range(1), str(invalid_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_work_folders_use_shared_folder_and_require_it_configured_on_cluster(
    spark, monkeypatch
):
    assert workspace.make_work_folder(spark, "trial").startswith(
        workspace.get_shared_folder(spark)
    )
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "a.setting.without.value")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.make_work_folder(spark, "trial")

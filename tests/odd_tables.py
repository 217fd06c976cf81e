"""Write copies of a table directory that are empty or include schema-valid edge-case rows.

All added rows are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowlantern.catalog import FEATURES
from tests.building import (
    INF,
    NAN,
    DEFAULT_METRICS,
    START,
    make_alert,
    at,
    make_flow,
    make_message,
    make_point,
)

STATIC_TABLES = ("feature_catalog", "model_scalers", "forest_nodes")
NUM_PART_FILES = 3

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\n",
    "{}",
    " { } ",
    "[]",
    "null",
    "12",
    '"text"',
    '[{"Flow Duration": 1}]',
    '{"Flow Duration": 1',
    '{"Flow Duration": 1} trailing',
    '{"Flow Duration": 1}{"Flow Duration": 2}',
    '{"Flow Duration": 1},{"Flow Duration": 2}',
    "{'Flow Duration': 1}",
    '{"Flow Duration": "12", "SYN Flag Count": 1}',
    '{"Flow Duration": true, "Flow Bytes/s": "", "SYN Flag Count": 1}',
    '{"Flow Duration": {"Flow Bytes/s": 3}, "Idle Min": [1, 2], "Idle Max": 7}',
    '{"Flow Duration": null, "flow duration": 5, "Flow Byts/s": 6, "note": "} {"}\n',
    '{"Flow Bytes/s": NaN, "Flow Packets/s": "NaN", "Idle Max": 1e3, "Idle Min": -0.0}',
    '{"Flow Bytes/s": Infinity, "Flow Packets/s": "-Infinity", "SYN Flag Count": "Infinity"}',
    '{"Flow Bytes/s": -Infinity, "Flow Packets/s": "INF", "Idle Max": "+Infinity", "ACK Flag Count": 1e30}',
    '{"Flow Bytes\\/s": 123456789012345678901234567890, "RST Flag Count": -2.75}',
]

_HEADERS = {
    -1: (
        "odd/one.CSV",
        "\N{BYTE ORDER MARK} Dst Port , Flow Byts/s,Flow Bytes/s,flow duration,Label,Idle Max",
    ),
    -2: ("no folder.csv.csv", "Idle Max,SYN Flag Cnt"),
    -3: ("odd/ünused %41 [x].csv", "Destination Port"),
}
_NUMERIC_STRINGS = [
    "5",
    "5.0",
    " +5e0 ",
    ".5",
    "5.",
    "0",
    "-0",
    "inf",
    "-INFINITY",
    "+Inf",
]
_NON_NUMERIC_STRINGS = ["NaN", "", " ", "1f", "0x1p3", "\t5"]


def _capture_files(_: list[dict]) -> list[dict]:
    return [
        {
            "capture_id": capture_id,
            "file_path": path,
            "delivered_at": START,
            "header_line": header,
        }
        for capture_id, (path, header) in _HEADERS.items()
    ]


def _capture_lines(rows: list[dict]) -> list[dict]:
    lines = [
        (-1, f"{port},{cell},junk,text,BENIGN,1")
        for port, cell in enumerate(_NUMERIC_STRINGS + _NON_NUMERIC_STRINGS)
    ]
    lines += [
        (-1, text)
        for text in (
            None,
            "",
            ",,,,,",
            "1,5,,text,Benign,1",
            "1,inf,,,x,1",
            "1,5,,text, Benign,1",
        )
    ]
    lines += [
        (-2, "1,1"),
        (-2, "1,1,"),
        (-2, "1e19,0"),
        (-3, "80"),
        (-3, ""),
        (-99, "of no capture"),
    ]
    lines += [(-1, "1,5,,100%0A,Benign\r,1"), (-2, "2,2\r")]
    lines += [(rows[0]["capture_id"], rows[0]["line_text"])] * (len(rows) // 2)
    return [
        {"line_id": -i, "capture_id": capture_id, "line_text": text}
        for i, (capture_id, text) in enumerate(lines)
    ]


def _labeled_flows(rows: list[dict]) -> list[dict]:
    overrides = [
        *({"idle_max": value} for value in (None, NAN, INF, -INF, 0.0, -0.0)),
        *({"flow_bytes_s": value} for value in (None, NAN, INF, -INF)),
        *(
            {"label": label}
            for label in (
                None,
                "",
                " bEnIgN ",
                "\tBenign",
                "Benign\n",
                "Bénign",
                "x" * 5_000,
            )
        ),
        *({"source_file": name} for name in ("", "A", "a ", "../up/%41=*")),
        {
            "source_file": "edges",
            "idle_max": 127.0,
            "idle_min": -129.0,
            "idle_std": 2.0**31,
            "idle_mean": 0.1,
        },
        {
            "source_file": "huge",
            "flow_bytes_s": None,
            "idle_max": 2.0**63,
            "idle_min": -(2.0**63),
            "idle_std": 1e39,
        },
        {"source_file": "hollow", "event_time": None, **dict.fromkeys(FEATURES)},
        {"event_time": START.replace(year=1969, second=1), "syn_flag_count": 0.5},
    ]
    edge_cases = [make_flow(-i, **values) for i, values in enumerate(overrides)]
    return edge_cases + [
        rows[0] | {"flow_id": 2**62 + i} for i in range(len(rows) // 2)
    ]


def _flow_messages(rows: list[dict]) -> list[dict]:
    edge_cases = [
        make_message(-i, i / 4, payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    sent_times = [None, at(0), at(-1e-6), at(700)]
    edge_cases += [
        make_message(i + 1, 600, "{}", sent_at=sent_at, flow_id=None)
        for i, sent_at in enumerate(sent_times)
    ]
    redeliveries = [
        {"message_id": 1_000 + i, "arrived_at": at(-i % 7)}
        for i in range(len(rows) // 2)
    ]
    return edge_cases + [rows[0] | overrides for overrides in redeliveries]


def _metric_points(rows: list[dict]) -> list[dict]:
    latest_seconds = (max(row["point_time"] for row in rows) - START).total_seconds()
    edge_cases = [
        make_point(
            -1, latest_seconds, "", total_flows=0, attack_count=0, flow_bytes_s=None
        ),
        make_point(2**62, latest_seconds - 900, "A", total_flows=10**12),
        make_point(2**62, latest_seconds - 900 - 1e-6, "a"),
        make_point(0, latest_seconds - 3_600, "a ", syn_flags=None),
        make_point(0, latest_seconds - 3_670, "a ", syn_flags=9),
        make_point(7, -56 * 365 * 86_400 - 0.5, "a,b=c\\"),
    ]
    return edge_cases + [rows[0]] * (len(rows) // 2)


def _alert_messages(rows: list[dict]) -> list[dict]:
    metric_overrides = [
        *({"total_flows": value} for value in (1.0, "1", None, True, 2**63, -5)),
        *(
            {"flow_duration": value}
            for value in (0.125, 2.675, -0.001, 1e22, 7, INF, -INF, NAN, "NaN", "7")
        ),
        {"attack_count": 0},
    ]
    edge_cases = [
        make_alert(-i, i, None, **values) for i, values in enumerate(metric_overrides)
    ]
    malformed = [
        None,
        "",
        "{}",
        json.dumps([DEFAULT_METRICS]),
        json.dumps(DEFAULT_METRICS) + "}",
    ]
    edge_cases += [
        make_alert(100 + i, 0) | {"payload": payload, "batch_id": None}
        for i, payload in enumerate(malformed)
    ]
    edge_cases += [
        make_alert(200 + i, seconds)
        for i, seconds in enumerate([0, 0, 60, 119.999999, 180, 3_590, 3_620])
    ]
    return edge_cases + [
        make_alert(1_000 + i, 17.3 * i, "busy") for i in range(len(rows) // 2)
    ]


_EDGE_CASE_GENERATORS = {
    "capture_files": _capture_files,
    "capture_lines": _capture_lines,
    "labeled_flows": _labeled_flows,
    "flow_messages": _flow_messages,
    "metric_points": _metric_points,
    "alert_messages": _alert_messages,
}


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Copy the tables, adding edge-case rows and a hot key (about a third of the rows) to the traffic tables.

    Each non-static table is shuffled and split into ``NUM_PART_FILES`` files.
    """
    for name in STATIC_TABLES:
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
    for name, generate_edge_cases in _EDGE_CASE_GENERATORS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = source_table.to_pylist()
        rows += generate_edge_cases(rows)
        random.Random(name).shuffle(rows)
        (target / f"{name}.parquet").mkdir()
        for part in range(NUM_PART_FILES):
            part_table = pa.Table.from_pylist(
                rows[part::NUM_PART_FILES], source_table.schema
            )
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    """Copy the tables, truncating those that grow with traffic."""
    for name in (*STATIC_TABLES, *_EDGE_CASE_GENERATORS):
        rows = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            rows if name in (*STATIC_TABLES, "capture_files") else rows.slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)

"""Serialization tests for flows, alerts and metric points. All payloads are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import json
import random
import random
import re

import pytest
from pyspark.sql.functions import lit, unix_micros

from flowlantern.catalog import CATALOG
from flowlantern.functions.alert_text import format_alert_text, format_two_decimals
from flowlantern.functions.features import feature_array
from flowlantern.functions.line_protocol import format_line_protocol
from flowlantern.operators.alerts import decode_alerts, encode_alerts
from flowlantern.operators.messages import decode_flows, encode_flows
from flowlantern.plans.dashboard import export_metric_lines
from flowlantern.plans.messages import publish_attack_alerts, publish_flow_messages
from flowlantern.plans.messages_sql import ATTACKED_INTERVALS
from flowlantern.schema import FLOW_MESSAGE_TYPES, METRICS, MissingColumnsError
from flowlantern.sources.tables import Tables
from flowlantern.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.building import (
    INF,
    NAN,
    make_alert,
    alerts,
    at,
    make_flow,
    flows,
    make_message,
    messages,
    make_point,
    points,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_decoding_accepts_only_numbers_from_single_complete_json_object(spark):
    expected = [
        ('{"Idle Min": 2, "Idle Max": 1e3, "Port": [1, {}]} ', False, 2.0, 1000.0),
        ('{"Idle Min": NaN, "Idle Max": "-Infinity"}', False, NAN, -INF),
        (
            '{"Idle Min": null, "idle max": 1, "inner": {"Idle Max": 1}}',
            False,
            None,
            None,
        ),
        ('{"Idle Min": "12", "Idle Max": 1}', True, None, 1.0),
        ('{"Idle Min": "INF", "Idle Max": Infinity}', True, None, INF),
        ('{"Idle Min": 2} {"Idle Max": 1}', True, None, None),
        ('{"Idle Min": 2, "Idle Max": 1', True, None, None),
        ('[{"Idle Min": 2}]', True, None, None),
        ("{}", False, None, None),
        (" \n", False, None, None),
        (None, False, None, None),
    ]
    decoded_df = decode_flows(
        messages(spark, *(make_message(1, 0, row[0]) for row in expected))
    )
    assert_same_rows(
        decoded_df.select("payload", "is_corrupt", "idle_min", "idle_max"), expected
    )


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    valid_payload = (
        '{ "Idle Min" : 1.5 , "other" : { "Idle Max" : [ 2 ] } , "Idle Max" : -3 }'
    )
    valid_tokens = re.findall(r'"[^"]*"|\S+', valid_payload)
    fuzz_tokens = [
        "",
        *'{ } [ ] , : "}" "7" "" "NaN" "-INF" +INF NaN -Infinity null true 01 1.'.split(),
    ]
    rng, payloads = random.Random(5), set()
    while len(payloads) < 4_000:
        tokens = rng.choice([valid_tokens[:], valid_tokens[:5] + valid_tokens[-4:]])
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.randint(0, 1)] = [rng.choice(fuzz_tokens)]
        payloads.add(" ".join(tokens))

    def parse_number(value: object) -> float | None:
        return float(value) if type(value) in (int, float) or value == "NaN" else None

    def parse_payload(payload: str) -> tuple:
        try:
            fields = json.loads(payload)
            return (
                payload,
                True,
                parse_number(fields.get("Idle Min")),
                parse_number(fields.get("Idle Max")),
            )
        except (ValueError, AttributeError):
            return payload, False, None, None

    decoded_df = decode_flows(
        messages(spark, *(make_message(1, 0, payload) for payload in payloads))
    )
    assert_same_rows(
        decoded_df.select("payload", "is_object", "idle_min", "idle_max"),
        map(parse_payload, payloads),
    )


def test_published_flows_round_trip_exactly_and_exclude_labels(spark, odd_folder):
    received_table = publish_flow_messages(spark, odd_folder).toArrow()
    sent_df = Tables(spark, odd_folder).flows.select(
        "flow_id", "event_time", feature_array()
    )
    assert repr(sorted(collect_rows(received_table.drop_columns("payload")))) == repr(
        sorted(collect_rows(sent_df))
    )
    feature_names = {feature.name for feature in CATALOG}
    assert all(
        json.loads(payload).keys() <= feature_names
        for payload in received_table["payload"].to_pylist()
    )


def test_encoding_fails_fast_on_missing_feature(spark):
    with pytest.raises(MissingColumnsError, match="idle_max"):
        encode_flows(flows(spark, make_flow(1)).drop("idle_max"))


def test_complete_alert_requires_integer_counts_and_numeric_means(spark):
    cases = [
        {},
        {"flow_bytes_s": NAN},
        {"flow_bytes_s": 3},
        {"syn_flags": 1.0},
        {"syn_flags": 2**63},
    ]
    decoded_df = decode_alerts(
        alerts(
            spark,
            *(
                make_alert(alert_id, 0, **overrides)
                for alert_id, overrides in enumerate(cases)
            ),
        )
    )
    expected = [
        (0, True, 1, 1.0),
        (1, True, 1, NAN),
        (2, True, 1, 3.0),
        (3, False, None, 1.0),
        (4, False, None, 1.0),
    ]
    assert_same_rows(
        decoded_df.select("alert_id", "is_complete", "syn_flags", "flow_bytes_s"),
        expected,
    )


def test_only_points_with_attacks_emit_alerts_and_duplicates_share_alert_id(spark):
    attack_point = make_point(1, 0, flow_bytes_s=INF, syn_flags=None)
    alerts_df = encode_alerts(
        points(
            spark,
            attack_point,
            attack_point,
            attack_point | {"total_flows": 2},
            make_point(2, 0, attack_count=0),
        )
    )
    assert sorted(
        count for _, count in alerts_df.groupBy("alert_id").count().collect()
    ) == [1, 2]
    assert_same_rows(
        decode_alerts(alerts_df).select("flow_bytes_s", "syn_flags").distinct(),
        [(INF, None)],
    )


def test_published_alerts_contain_interval_metrics(spark, odd_folder):
    published_df = publish_attack_alerts(spark, odd_folder)
    assert_matches_sql(published_df.drop("payload"), ATTACKED_INTERVALS, odd_folder)
    assert all(
        json.loads(row.payload)["total_flows"] == row.total_flows
        for row in published_df.collect()
    )


def test_alert_text_rounds_from_exact_float_value(spark):
    metrics = {
        "fwd_pkt_len_max": 0.125,
        "flow_duration": 2.675,
        "flow_packets_s": -INF,
        "flow_bytes_s": 1234567.0,
    }
    text = (
        points(spark, make_point(1, 0, total_flows=1200, rst_flags=7, **metrics))
        .select(format_alert_text("µs"))
        .first()[0]
    )
    assert text.split("\n") == [
        "🚨 *NETWORK ATTACK DETECTED (BATCH)* 🚨",
        "",
        "• *Total Flows:* 1200",
        "• *Attacks Detected:* 1",
        "• *Max Fwd Pkt Len:* 0.12 Bytes",
        "• *Avg Duration:* 2.67 µs",
        "• *Flow Packets/s:* -inf",
        "• *Flow Bytes/s:* 1234567.00",
        "• *SYN Flags:* 1",
        "• *RST Flags:* 7",
        "• *ACK Flags:* 1",
        "• *FIN Flags:* 1",
        "• *PSH Flags:* 1",
        "",
        "_Check Grafana for more details_",
    ]


def test_line_protocol_escapes_tag_and_omits_unsupported_values(spark):
    edge_case_point = make_point(
        1,
        0.5,
        "tap 1,a=b",
        **dict.fromkeys(METRICS[1:-2]),
        bwd_pkt_len_max=INF,
        flow_duration=0.25,
    )
    line = (
        points(spark, edge_case_point)
        .select(format_line_protocol("traffic"))
        .first()[0]
    )
    assert (
        line
        == r"traffic,source=tap\ 1\,a\=b total_flows=1i,flow_duration=0.25 1741078800500000000"
    )


def test_metric_points_round_trip_through_line_protocol(spark, odd_folder):
    def parse_line(line: str) -> tuple:
        series, fields, nanos = line.rsplit(" ", 2)
        raw_values = dict(field.split("=") for field in fields.split(","))
        values = {
            name: int(text[:-1]) if text.endswith("i") else float(text)
            for name, text in raw_values.items()
        }
        return (
            re.sub(r"\\(.)", r"\1", series.partition("=")[2]),
            int(nanos) // 1_000,
            *map(values.get, METRICS),
        )

    stored_df = (
        Tables(spark, odd_folder)
        .read("metric_points")
        .select("source_tag", unix_micros("point_time"), *METRICS)
    )
    assert_same_rows(
        [
            parse_line(line)
            for (line,) in export_metric_lines(spark, odd_folder).collect()
        ],
        stored_df,
    )


def test_open_topic_parses_kafka_and_folder_uris():
    topic = open_topic(
        "kafka://one:9092,two:9092/flows?minPartitions=9",
        FLOW_MESSAGE_TYPES,
        batch_limit=500,
    )
    assert topic == KafkaTopic(
        "one:9092,two:9092", "flows", FLOW_MESSAGE_TYPES, 500, {"minPartitions": "9"}
    )
    expected = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "9",
    }
    assert topic.reader_options("latest").items() >= expected.items()
    assert open_topic("hdfs:///topics/flows", FLOW_MESSAGE_TYPES) == FolderTopic(
        "hdfs:///topics/flows", FLOW_MESSAGE_TYPES
    )


def test_kafka_records_deserialize_with_and_without_headers(spark):
    topic = KafkaTopic("unused:9092", "flows", FLOW_MESSAGE_TYPES)
    sent_df = topic.to_records(
        messages(spark, make_message(7, 0.000001, "é", flow_id=None))
    )
    records_df = sent_df.withColumns(
        {"partition": lit(1), "offset": lit(5), "timestamp": lit(at(9))}
    )
    assert collect_rows(topic.from_records(records_df)) == [
        (7, 1, None, at(0.000001), at(9), "é")
    ]
    no_headers_df = records_df.withColumn(
        "headers", lit(None).cast(sent_df.schema["headers"].dataType)
    )
    assert collect_rows(topic.from_records(no_headers_df)) == [
        (2**48 + 5, 1, None, None, at(9), "é")
    ]


def test_format_two_decimals_matches_python_across_magnitudes(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-5, 20) for _ in range(10_000)]
    values += [
        rng.randrange(10**digits) + hundredths / 100 + 0.005
        for digits in range(15)
        for hundredths in range(100)
    ]
    values += [rng.random() * 10.0**exponent for exponent in range(17, 309, 3)]
    values += [
        0.0,
        -0.0,
        0.999,
        5e-324,
        1e15 + 0.25,
        1e18,
        2.0**63,
        1e23,
        1.7976931348623157e308,
        INF,
        -INF,
        NAN,
    ]
    formatted_df = spark.createDataFrame(
        [(value,) for value in values], "x double"
    ).select(format_two_decimals("x"))
    assert [text for (text,) in formatted_df.collect()] == [
        f"{value:.2f}" for value in values
    ]

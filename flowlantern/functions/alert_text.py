"""Format alerts as chat messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, lit

from flowlantern.schema import METRIC_TYPES

# Markdown message template: heading, one (label, metric, unit) per line, and footer.
HEADING = "🚨 *NETWORK ATTACK DETECTED (BATCH)* 🚨"
METRIC_LINES = (
    ("Total Flows", "total_flows", ""),
    ("Attacks Detected", "attack_count", ""),
    ("Max Fwd Pkt Len", "fwd_pkt_len_max", " Bytes"),
    ("Avg Duration", "flow_duration", " {duration_unit}"),
    ("Flow Packets/s", "flow_packets_s", ""),
    ("Flow Bytes/s", "flow_bytes_s", ""),
    ("SYN Flags", "syn_flags", ""),
    ("RST Flags", "rst_flags", ""),
    ("ACK Flags", "ack_flags", ""),
    ("FIN Flags", "fin_flags", ""),
    ("PSH Flags", "psh_flags", ""),
)
FOOTER = "_Check Grafana for more details_"

# Number of nine-digit groups needed to represent the largest double.
_DIGIT_GROUPS = 35


def format_two_decimals(column: str) -> Column:
    """Format a double to two decimal places, rounding its exact value half to even: 2.675 gives 2.67.

    The JVM prints only about 17 significant digits of a double, so the fractional part is rounded separately from
    the integer part. Values beyond 64 bits are expanded by repeatedly doubling their leading bits in base 10^9.
    """
    magnitude = f"abs({column})"
    fraction = f"format_number({magnitude} - floor({magnitude}), '0.00')"
    shift = f"(int(log2({magnitude})) - 57)"
    leading_bits = f"bigint({magnitude} / pow(2, {shift}))"
    digit_groups = f"""aggregate(
        sequence(1, {shift}),
        concat(array_repeat(0L, {_DIGIT_GROUPS - 2}), array({leading_bits} div 1000000000, {leading_bits} % 1000000000)),
        (half, step) -> transform(half, (nine, at) -> nine * 2 % 1000000000 + nvl(get(half, at + 1) div 500000000, 0))
    )"""
    return expr(f"""if(startswith(string({column}), '-'), '-', '') || CASE
            WHEN isnan({column}) THEN 'nan'
            WHEN {magnitude} = double('inf') THEN 'inf'
            WHEN {magnitude} < 1e18 THEN (floor({magnitude}) + int(left({fraction}, 1))) || right({fraction}, 3)
            ELSE trim(LEADING '0' FROM array_join(transform({digit_groups}, nine -> lpad(nine, 9, '0')), '')) || '.00'
        END""")


def format_alert_text(duration_unit: str = "ms") -> Column:
    """Build the alert message from a row's traffic metrics. ``duration_unit`` is a label; values are not converted."""
    lines = [
        concat(
            lit(f"• *{label}:* "),
            (
                format_two_decimals(metric)
                if METRIC_TYPES[metric] == "double"
                else col(metric).cast("string")
            ),
            lit(unit.format(duration_unit=duration_unit)),
        )
        for label, metric, unit in METRIC_LINES
    ]
    return concat_ws("\n\n", lit(HEADING), concat_ws("\n", *lines), lit(FOOTER))

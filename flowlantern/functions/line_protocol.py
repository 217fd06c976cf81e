"""Format metric points in line protocol for bulk loading into time-series databases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
    unix_micros,
)

from flowlantern.functions.features import NULL_UNLESS_FINITE, apply_rule
from flowlantern.schema import METRIC_TYPES

# The measurement that the dashboard's panels query.
MEASUREMENT = "network_traffic_stats"


def format_line_protocol(measurement: str = MEASUREMENT) -> Column:
    """Format a point as ``measurement,source=tag field=value,... nanoseconds``.

    The protocol does not support null, NaN or infinity, so metrics with those values are omitted.
    """

    def format_field(metric: str, sql_type: str) -> Column:
        if sql_type == "double":
            return concat(
                lit(f"{metric}="), apply_rule(NULL_UNLESS_FINITE, metric).cast("string")
            )
        return concat(lit(f"{metric}="), col(metric).cast("string"), lit("i"))

    single_line_tag = translate(nullif(col("source_tag"), lit("")), "\r\n", "  ")
    tag = concat(lit("source="), regexp_replace(single_line_tag, r"[ ,=\\]", r"\\$0"))
    return concat_ws(
        " ",
        concat_ws(",", lit(measurement), tag),
        concat_ws(
            ",",
            *(
                format_field(metric, sql_type)
                for metric, sql_type in METRIC_TYPES.items()
            ),
        ),
        concat(unix_micros("point_time").cast("string"), lit("000")),
    ).alias("line")

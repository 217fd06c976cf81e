"""The command line: one command per job.

A FLOWS argument is a tree of Parquet flow files. A TOPIC is ``kafka://host:port/name`` or a folder. A MODEL
is a saved MLlib pipeline, or ``folder#name`` for a model in the tables of that folder.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowlantern.functions.buckets import HOUR, MICROS
from flowlantern.functions.labels import target
from flowlantern.jobs import archive, replay, training
from flowlantern.jobs.cleaning import (
    CleanStore,
    clean_folder,
    get_current_deliveries,
    upsert_deliveries,
)
from flowlantern.models import comparison, validation
from flowlantern.models.export import export_forest
from flowlantern.models.training import BALANCED_SPEC, SERVED_SPEC, ForestSpec
from flowlantern.operators import profiling, sampling, timeseries
from flowlantern.operators.preparation import prepare_training_data
from flowlantern.plans import named_queries
from flowlantern.schema import ALERT_MESSAGE_TYPES, FLOW_MESSAGE_TYPES
from flowlantern.session import build_session
from flowlantern.sources import files
from flowlantern.sources.csv_captures import read_captures
from flowlantern.sources.flow_files import read_flows
from flowlantern.sources.metric_store import MetricStore, export_lines
from flowlantern.sources.tables import load_classifier
from flowlantern.sources.topics import Topic, open_topic
from flowlantern.streaming import alerts
from flowlantern.streaming.monitor import INTERVAL_SECONDS, SOURCE_TAG, Monitor
from flowlantern.workspace import checkpoint_dataframe, materialize_to_parquet

MAX_DISPLAY_ROWS = 400

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a tree of CSV captures into one Parquet output each."""
    return clean_folder(
        spark,
        args.csv_folder,
        CleanStore(args.store, narrow=args.narrow),
        args.quarantine,
    )


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean only new and changed CSV captures, each replacing the output of its file name."""
    store = CleanStore(args.store, narrow=args.narrow)
    upsert_deliveries(
        read_captures(spark, args.csv_folder, modified_after=args.since), store
    )
    return get_current_deliveries(spark, store).orderBy("source_file")


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the columns, size, class balance and bad cells of flow files."""
    flows = _load_flows(spark, args)
    profiling.log_columns(flows)
    return profiling.profile_flows(flows).orderBy("source_file")


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the forest for the monitor, and save it with a JSON report."""
    training.train_served_forest(
        _stage_training_data(spark, args),
        args.model,
        args.report,
        _build_forest_spec(args),
    )


def balance(spark: SparkSession, args: Namespace) -> None:
    """Store the scaled training side with the synthetic flows that balance it, and report the rows per class."""
    training.stage_balanced_training(_load_flows(spark, args), args.output)


def train_balanced(spark: SparkSession, args: Namespace) -> None:
    """Train the large forest on balanced classes, and export its model, holdout, importances and report."""
    training.train_balanced_forest(
        _stage_training_data(spark, args), args.output, _build_forest_spec(args)
    )


def cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the balanced forest's attack F1 over stratified folds."""
    rows = prepare_training_data(_load_flows(spark, args))
    if args.first:
        rows = sampling.take_shuffled_rows(rows, args.first)
    return validation.cross_validate(rows, args.folds, _build_forest_spec(args))


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Judge a model on labelled flows, and write all quality measures as a JSON report."""
    scored = load_classifier(spark, args.model).score(_load_flows(spark, args))
    verdicts = checkpoint_dataframe(
        scored.select(target(), "attack_probability", "prediction")
    )
    files.write_json(spark, args.report, training.evaluate_in_full(verdicts))


def export_model(spark: SparkSession, args: Namespace) -> None:
    """Store a trained model as plain tables, to be opened as FOLDER#NAME."""
    export_forest(spark, args.model, args.folder, args.name)


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set models side by side on the flows that ``train`` holds out."""
    _, test = sampling.split_train_test(
        sampling.random_split(prepare_training_data(_load_flows(spark, args)))
    )
    return comparison.compare_models(
        test, [load_classifier(spark, address) for address in args.models]
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Classify flow files, and merge them with their verdicts into an archive."""
    archive.archive_scored(
        _load_flows(spark, args), load_classifier(spark, args.model), args.archive
    )


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Let another model revise the verdicts of an archive's latest flows."""
    table = archive.open_archive(spark, args.archive)
    revised = archive.rescore_recent(
        spark, table, load_classifier(spark, args.model), args.hours * HOUR
    )
    print(
        f"Revised {revised} verdicts."
        if revised
        else "Nothing to revise: no timed flow awaits this model."
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small files in the archive of a stopped monitor into a few per hour."""
    return archive.compact_stream_archive(spark, args.archive.rstrip("/")).orderBy(
        "hour_start"
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish flow files to the flow topic, without their labels."""
    flows = _load_flows(spark, args)
    if args.head:
        flows = sampling.head_per_file(flows, args.head)
    replay.publish_flows(flows, open_topic(args.topic, FLOW_MESSAGE_TYPES))


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Classify the flow topic, archive the flows, store traffic metrics and raise alerts."""
    watcher = Monitor(
        load_classifier(spark, args.model),
        args.output,
        MetricStore(args.metrics or f"{args.output}/points"),
        open_topic(args.alerts or f"{args.output}/alert_topic", ALERT_MESSAGE_TYPES),
        source_tag=args.tag,
        interval_seconds=None if args.per_batch else INTERVAL_SECONDS,
        keep_scaled=args.keep_scaled,
        count_corrupt=not args.skip_corrupt,
        count_infinite=not args.skip_infinite,
    )
    watcher.watch(
        _subscribe(
            spark, open_topic(args.topic, FLOW_MESSAGE_TYPES, args.batch_limit), args
        )
    ).run(args.every)


def notify(spark: SparkSession, args: Namespace) -> None:
    """Turn each alert into a chat message in OUTPUT/outbox, and list incomplete reports of attacks beside them."""
    messages = _subscribe(
        spark, open_topic(args.topic, ALERT_MESSAGE_TYPES, args.batch_limit), args
    )
    alerts.notify(messages, args.output, args.duration_unit, args.horizon).run(
        args.every
    )


def panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a dashboard panel from a metric store."""
    series = MetricStore(args.metrics).panel(
        spark, timeseries.PANELS[args.name], args.as_of
    )
    return timeseries.get_latest_values(series) if args.latest else series


def export_points(spark: SparkSession, args: Namespace) -> None:
    """Write a metric store in line protocol, for loading into a time-series database."""
    export_lines(MetricStore(args.metrics).read(spark), args.output)


def screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take CSV captures through cleaning, publishing and scoring, to an alert per attacked capture."""
    return replay.run_detection_pipeline(
        read_captures(spark, args.csv_folder),
        load_classifier(spark, args.model),
        args.output,
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    result = named_queries()[args.name](spark, args.folder)
    return materialize_to_parquet(result, args.output) if args.output else result


def _load_flows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_flows(spark, args.flows, fill=args.fill_absent)


def _stage_training_data(spark: SparkSession, args: Namespace) -> DataFrame:
    flows = sampling.sample(_load_flows(spark, args), args.sample_percent)
    return training.stage_training_table(flows, args.staging)


def _build_forest_spec(args: Namespace) -> ForestSpec:
    return ForestSpec(
        args.trees, args.max_depth, args.min_leaf_rows, args.seed, args.max_rows
    )


def _subscribe(spark: SparkSession, topic: Topic, args: Namespace) -> DataFrame:
    return (
        topic.subscribe_from_latest(spark, args.output)
        if args.from_latest
        else topic.subscribe(spark)
    )


def _micros(text: str) -> int:
    time = datetime.fromisoformat(text)
    return round(time.replace(tzinfo=time.tzinfo or timezone.utc).timestamp() * MICROS)


def _add_forest_options(option: Callable[..., Any], defaults: ForestSpec) -> None:
    for name, value in vars(defaults).items():
        option(
            f"--{name.replace('_', '-')}",
            type=int,
            default=value,
            help="default: %(default)s",
        )


def _add_training_options(option: Callable[..., Any], defaults: ForestSpec) -> None:
    option(
        "--sample-percent",
        type=int,
        default=100,
        help="use only this share of the flows",
    )
    option("--staging", help="keep the training table here")
    _add_forest_options(option, defaults)


def _add_stream_options(option: Callable[..., Any]) -> None:
    option(
        "--every",
        help='keep running, with a micro-batch this often ("10 seconds"); default: stop when done',
    )
    option(
        "--from-latest",
        action="store_true",
        help="on the first start, skip what the topic already holds",
    )
    option(
        "--batch-limit",
        type=int,
        help="most records (Kafka) or files (folder) in one micro-batch",
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="flowlantern", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, *arguments: str, epilog: str | None = None
    ) -> Callable[..., Any]:
        options = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=run)
        for name in arguments:
            options.add_argument(name, metavar=name.upper())
        if "flows" in arguments:
            options.add_argument(
                "--fill-absent",
                action="store_true",
                help="accept files that lack some features",
            )
        return options.add_argument

    option = command(clean, "csv_folder", "store")
    option(
        "--narrow",
        action="store_true",
        help="store each capture in the smallest numeric types",
    )
    option("--quarantine", help="keep the dropped lines in this table")
    option = command(deliver, "csv_folder", "store")
    option(
        "--narrow",
        action="store_true",
        help="store each capture in the smallest numeric types",
    )
    option(
        "--since",
        type=_micros,
        help="do not even open files last changed before this time, in ISO 8601",
    )
    command(profile, "flows")

    _add_training_options(command(train, "flows", "model", "report"), SERVED_SPEC)
    command(balance, "flows", "output")
    _add_training_options(command(train_balanced, "flows", "output"), BALANCED_SPEC)
    option = command(cross_validate, "flows")
    option("--folds", type=int, default=5)
    option(
        "--first",
        type=int,
        help="for a quick run, use only the first flows of a repeatable shuffle",
    )
    _add_forest_options(option, BALANCED_SPEC)
    command(compare, "flows")("models", nargs="+", metavar="MODEL")
    command(evaluate, "flows", "model", "report")
    command(export_model, "model", "folder", "name")
    command(score, "flows", "model", "archive")
    command(rescore, "archive", "model")(
        "--hours", type=int, default=24, help="default: %(default)s"
    )

    command(publish, "flows", "topic")(
        "--head", type=int, help="publish only the first flows of each file"
    )
    option = command(monitor, "topic", "model", "output")
    option("--metrics", help="the metric store; default: OUTPUT/points")
    option("--alerts", help="the alert topic; default: OUTPUT/alert_topic")
    option("--tag", default=SOURCE_TAG, help="this monitor's name in points and alerts")
    option(
        "--per-batch",
        action="store_true",
        help="one point per micro-batch instead of per ten seconds",
    )
    option("--keep-scaled", action="store_true", help="archive the scaled features too")
    option(
        "--skip-corrupt",
        action="store_true",
        help="archive corrupt messages, but leave them out of the points",
    )
    option(
        "--skip-infinite",
        action="store_true",
        help="do the same with flows that have an infinite rate",
    )
    _add_stream_options(option)
    command(compact, "archive")
    option = command(notify, "topic", "output")
    option("--duration-unit", default="ms", help="the caption after the mean duration")
    option(
        "--horizon", help='how long to remember an alert ("7 days"); default: for ever'
    )
    _add_stream_options(option)

    option = command(panel, "metrics")
    option("name", choices=timeseries.PANELS)
    option(
        "--as-of",
        type=_micros,
        help="the panel's end in ISO 8601; default: the latest point",
    )
    option(
        "--latest", action="store_true", help="show only each metric's last known value"
    )
    command(export_points, "metrics", "output")
    command(screen, "csv_folder", "model", "output")
    option = command(
        query,
        epilog="\n".join(
            f"{name:30}{run.__doc__}" for name, run in named_queries().items()
        ),
    )
    option(
        "name", choices=named_queries(), metavar="NAME", help="one of the queries below"
    )
    option("folder", metavar="FOLDER")
    option("--output", help="write the whole result here as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the start of its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowlantern").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)

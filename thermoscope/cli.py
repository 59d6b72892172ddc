"""Anomaly detection and monitoring for temperature telemetry on Apache Spark."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from thermoscope import plans, schemas
from thermoscope.model.forest import ForestSettings
from thermoscope.model.grouped import train_per_sensor
from thermoscope.model.store import load_detector
from thermoscope.model.training import SAMPLE_KEY, union_populations
from thermoscope.operators.selection import (
    STATUSES,
    TEMPERATURE_FILTERS,
    TIME_RANGES,
    Selection,
)
from thermoscope.sources.cassandra import CassandraResults
from thermoscope.sources.inputs import stream_parquet
from thermoscope.sources.results import ResultsTable, message_quarantine
from thermoscope.sources.tables import Table
from thermoscope.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from thermoscope.streaming import alerts, feeds, latency, scoring, sensors, windows
from thermoscope.streaming.adaptive import AdaptiveScorer
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import ScoringSink, load_scorer, start_scoring
from thermoscope.workflows import deployment, maintenance
from thermoscope.workflows.deployment import PromotionPolicy, train_and_save
from thermoscope.workflows.serving import refresh_dashboard, write_anomaly_report
from thermoscope.workspace import temporary_intermediates

_KEYED_TABLES = {
    "results": ResultsTable,
    "quarantine": message_quarantine,
    "deviations": alerts.deviations_table,
    "latencies": latency.latencies_table,
    "newest": sensors.newest_results_table,
    "rate-alerts": alerts.rate_alerts_table,
    "sessions": sensors.sessions_table,
    "statistics": windows.statistics_table,
    "throttled-alerts": alerts.throttled_alerts_table,
    "timely-counts": windows.timely_counts_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and Spark's settings come from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("thermoscope").setLevel(args.log_level)
    try:
        args.command(args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def train(args: Namespace) -> None:
    """Train the detector on normal and hot samples and save it."""
    reader = _get_spark_session().read.schema(schemas.SAMPLE_SCHEMA)
    samples = union_populations(reader.parquet(args.normal), reader.parquet(args.hot))
    detector = train_and_save(
        samples, args.model, _settings_from_args(ForestSettings, args), SAMPLE_KEY
    )
    print(
        f"Trained on {detector.n_train} samples; scores above {detector.score_cut} are flagged."
    )


def train_sensors(args: Namespace) -> None:
    """Train a detector for each sensor on its stored results and save them all."""
    models = train_per_sensor(
        _results_table_from_args(args).read(),
        args.model,
        _settings_from_args(ForestSettings, args),
    )
    print(f"Trained detectors for {models.count()} sensors.")


def promote(args: Namespace) -> None:
    """Replace the saved detector by a candidate if labelled readings show it to be better."""
    spark = _get_spark_session()
    candidate = load_detector(spark, args.candidate, args.detector)
    labeled = spark.read.schema(schemas.LABELED_READING_SCHEMA).parquet(args.labels)
    policy = _settings_from_args(PromotionPolicy, args)
    deployment.promote(candidate, labeled, args.model, policy).show(vertical=True)


def publish(args: Namespace) -> None:
    """Publish a Parquet table of readings to the topic; with --progress, follow it as a stream."""
    if args.progress:
        readings = stream_parquet(
            _get_spark_session(), args.readings, schemas.READING_SCHEMA
        )
        feeds.publish(
            readings, _topic_from_args(args), _settings_from_args(StreamRun, args)
        ).awaitTermination()
    else:
        feeds.publish(
            _get_spark_session()
            .read.schema(schemas.READING_SCHEMA)
            .parquet(args.readings),
            _topic_from_args(args),
        )


def score(args: Namespace) -> None:
    """Score the topic's messages as a stream into the results table."""
    if args.adaptive and args.cassandra:
        raise ValueError(
            "--adaptive learns from arrival times, which only --results keeps."
        )
    if args.adaptive and args.sensor_models:
        raise ValueError(
            "--adaptive retrains the fleet's detector and takes no --sensor-models."
        )
    sink = ScoringSink(
        _results_table_from_args(args), args.quarantine, args.keep_scores
    )
    run = _settings_from_args(StreamRun, args)
    start = {"latest_at_s": time.time() if args.latest else None}
    if args.adaptive:
        scorer = AdaptiveScorer(args.model, sink)
        scorer.start(_topic_from_args(args), run, **start).awaitTermination()
        scorer.await_training()
    else:
        judges = {
            "detector_name": args.detector,
            "sensor_models_location": args.sensor_models,
        }
        start_scoring(
            _topic_from_args(args), args.model, sink, run, **judges, **start
        ).awaitTermination()
    counts = sink.counts
    print(
        f"Read {counts.consumed} messages: {counts.rejected} rejected, {counts.flagged} flagged."
    )


def catch_up(args: Namespace) -> None:
    """Score the backlog that score --latest skipped. Stop the stream first."""
    judge = load_scorer(
        _get_spark_session(), args.model, args.detector, args.sensor_models
    )
    sink = ScoringSink(_results_table_from_args(args), args.quarantine)
    counts = scoring.catch_up(
        _topic_from_args(args), judge, sink, StreamRun(args.progress)
    )
    print(
        f"Caught up on {counts.consumed} messages, of which {counts.rejected} were rejected."
    )


def archive(args: Namespace) -> None:
    """Copy the messages of all topics in a log folder to a lasting archive, each once."""
    run = _settings_from_args(StreamRun, args)
    feeds.start_log_archiving(
        _get_spark_session(), args.log, args.archive, run
    ).awaitTermination()


def recover(args: Namespace) -> None:
    """Store the readings that can be salvaged from the quarantine. Stop the stream first."""
    spark = _get_spark_session()
    quarantine = message_quarantine(spark, args.quarantine)
    judge = load_scorer(spark, args.model, args.detector, args.sensor_models)
    print(
        f"Recovered {maintenance.recover(quarantine, judge, _results_table_from_args(args))} readings."
    )


def dashboard(args: Namespace) -> None:
    """Write the dashboard's summary, chart series and sensor list for a selection."""
    selection = _settings_from_args(Selection, args)
    refresh_dashboard(
        _results_table_from_args(args), args.output, selection, args.now
    ).summary.show(truncate=False)


def report(args: Namespace) -> None:
    """Write one line of text for every stored anomaly."""
    write_anomaly_report(_results_table_from_args(args), args.output)


def compact(args: Namespace) -> None:
    """Copy a results table, or a monitor's, without its replaced writes, into few files."""
    spark = _get_spark_session()
    table = _KEYED_TABLES[args.kind]
    table(spark, args.results).compact_into(table(spark, args.into))


def run(args: Namespace) -> None:
    """Run a ready-made job on a telemetry folder, and show or write its result."""
    job = plans.jobs()[args.job]
    options = {
        name: vars(args)[name]
        for name in ("folder", "now")
        if vars(args)[name] is not None
    }
    choices = {choice.name: vars(args)[choice.name] for choice in fields(Selection)}
    choices = {name: choice for name, choice in choices.items() if choice is not None}
    parameters = inspect.signature(job).parameters
    if choices and "selection" in parameters:
        choices = {"selection": Selection(**choices)}
    options |= choices
    if unknown := options.keys() - parameters.keys():
        raise ValueError(f"{args.job} takes no {min(unknown).replace('_', ' ')}.")
    if "now" in parameters:
        options.setdefault("now", time.time())
    spark = _get_spark_session()
    with temporary_intermediates(spark):
        result = job(spark, args.data, **options)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def jobs(args: Namespace) -> None:
    """List the ready-made jobs, or describe one."""
    if args.job:
        print(inspect.getdoc(plans.jobs()[args.job]))
        return
    for name, job in plans.jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="thermoscope", description=__doc__, allow_abbrev=False)
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], None], **locations: str) -> ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        options.set_defaults(command=command)
        for name, meaning in locations.items():
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=meaning
            )
        return options

    options = add(
        train, normal="normal samples", hot="hot samples", model="model location"
    )
    _add_settings_options(options, ForestSettings)

    options = add(train_sensors, model="location of the sensors' models")
    _add_results_options(options)
    _add_settings_options(options, ForestSettings)

    options = add(
        promote,
        model="model location of the deployed detector",
        candidate="model location or detector catalog",
        labels="table of labelled readings",
    )
    options.add_argument("--detector", help="which of several candidates to try")
    _add_settings_options(options, PromotionPolicy)

    options = add(publish, readings="table of sensor_id, epoch_s and temperature")
    options.add_argument(
        "--progress", metavar="PATH", help="where a stream saves its progress"
    )
    _add_stream_options(options)

    options = add(
        score,
        model="model location or detector catalog",
        quarantine="where invalid messages go",
        progress="where the stream saves its progress",
    )
    _add_stream_options(options)
    _add_results_options(options)
    options.add_argument(
        "--keep-scores", action="store_true", help="store scores with the flags"
    )
    options.add_argument(
        "--sensor-models", metavar="PATH", help="as saved by train-sensors"
    )
    options.add_argument(
        "--latest", action="store_true", help="skip the backlog at a first start"
    )
    judge = options.add_mutually_exclusive_group()
    judge.add_argument("--detector", help="which of several saved detectors to use")
    judge.add_argument(
        "--adaptive", action="store_true", help="retrain when flagging drifts"
    )

    as_for_score = {"model": "as for score", "quarantine": "as for score"}
    catching_up = add(catch_up, **as_for_score, progress="that of the stream")
    _add_topic_options(catching_up)
    for options in (catching_up, add(recover, **as_for_score)):
        _add_results_options(options)
        options.add_argument("--sensor-models", metavar="PATH", help="as for score")
        options.add_argument("--detector", help="as for score")

    options = add(
        archive, log="log folder", archive="its archive", progress="as for score"
    )
    options.add_argument("--every", help="as for score")

    options = add(dashboard, output="where each refresh is written as a new version")
    _add_results_options(options)
    _add_selection_options(options)
    options.set_defaults(
        **{choice.name: choice.default for choice in fields(Selection)}
    )

    _add_results_options(
        add(report, output="where each report is written as a new version")
    )
    options = add(compact, results="the table", into="location of the new table")
    options.add_argument("--kind", choices=_KEYED_TABLES, default="results")

    options = add(run, data="telemetry folder")
    options.add_argument(
        "job", choices=plans.jobs(), metavar="job", help="see the jobs command"
    )
    options.add_argument(
        "--output", metavar="PATH", help="new Parquet folder for the result"
    )
    options.add_argument(
        "--folder", metavar="PATH", help="where the job keeps its own tables"
    )
    _add_selection_options(options)
    add(jobs).add_argument("job", nargs="?", choices=plans.jobs(), metavar="job")
    return parser


def _add_settings_options(options: ArgumentParser, settings: type) -> None:
    """An option for each field of a dataclass, with the field's default."""
    for field in fields(settings):
        flag = f"--{_to_kebab_case(field.name)}"
        options.add_argument(flag, type=type(field.default), default=field.default)


def _add_stream_options(options: ArgumentParser) -> None:
    _add_topic_options(options)
    options.add_argument(
        "--every", help="run until stopped, at an interval such as '10 seconds'"
    )


def _add_topic_options(options: ArgumentParser) -> None:
    log = options.add_mutually_exclusive_group(required=True)
    log.add_argument("--log", metavar="PATH", help="folder that holds the topic")
    log.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    options.add_argument("--topic", default=DEFAULT_TOPIC)
    options.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="option of the Kafka connector or of the file source",
    )


def _add_results_options(options: ArgumentParser) -> None:
    store = options.add_mutually_exclusive_group(required=True)
    store.add_argument(
        "--results", metavar="PATH", help="location of the results table"
    )
    store.add_argument("--cassandra", metavar="CATALOG.KEYSPACE.TABLE")
    options.add_argument(
        "--table", metavar="NAMESPACE.TABLE", help="catalog name for --results"
    )


def _add_selection_options(options: ArgumentParser) -> None:
    options.add_argument("--time-range", choices=TIME_RANGES)
    options.add_argument("--sensor", dest="sensor_ids", action="append", metavar="ID")
    options.add_argument("--temp-filter", choices=TEMPERATURE_FILTERS)
    options.add_argument("--temp-min", type=float)
    options.add_argument("--temp-max", type=float)
    options.add_argument("--anomaly-filter", choices=STATUSES)
    options.add_argument(
        "--now", type=float, help="in epoch seconds; the present by default"
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_spark_session() -> SparkSession:
    """The commands serve no web page; Spark's event log has the same figures."""
    builder = SparkSession.builder.appName("thermoscope")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _topic_from_args(args: Namespace) -> Topic:
    kind, address = (KafkaTopic, args.kafka) if args.kafka else (FolderTopic, args.log)
    return kind(_get_spark_session(), address, args.topic, **dict(args.option))


def _results_table_from_args(args: Namespace) -> Table:
    if args.cassandra:
        return CassandraResults(_get_spark_session(), args.cassandra)
    return ResultsTable(_get_spark_session(), args.results, args.table)


def _settings_from_args(settings: type, args: Namespace):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )

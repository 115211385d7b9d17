"""Command-line interface with one subcommand per job. All inputs and outputs are passed as paths."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.errors import JobError, StorageError
from arrivalcast.jobs import (
    end_to_end,
    exploration,
    ingest,
    model_training,
    model_upkeep,
    scoring,
    training_table,
)
from arrivalcast.models import explain, store
from arrivalcast.operators.imputation import learn_fill_values, load_fill_values
from arrivalcast.plans.scoring import FILL_STRATEGIES
from arrivalcast.queries.catalog import QUERIES
from arrivalcast.reporting import log_to_stderr
from arrivalcast.schema import INTEGER_COLUMNS
from arrivalcast.session import tune_shuffle_partitions, start_session
from arrivalcast.sources import inputs
from arrivalcast.sources.csv_checks import audit_integers, infer_types
from arrivalcast.sources.csv_files import CsvFiles
from arrivalcast.sources.scratch import create_scratch_dir
from arrivalcast.sources.stages import StageStore
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import read_table, get_table_path, write_table
from arrivalcast.streaming.deliveries import DeliveredFlights
from arrivalcast.streaming.distinct import FlightDeduplicator
from arrivalcast.streaming.monitors import (
    DailyErrorMonitor,
    PlaneCoverageMonitor,
    RouteMeanMonitor,
)
from arrivalcast.streaming.predictions import StreamingPredictor
from arrivalcast.streaming.runner import StreamTarget, read_flight_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

OPTIONS = {
    "files": {
        "nargs": "+",
        "help": "CSV files, plain or compressed, or folders of them",
    },
    "flights": {"nargs": "+", "help": "flight records: CSV files or Parquet tables"},
    "new-flights": {
        "nargs": "+",
        "help": "the new flights: CSV files or Parquet tables",
    },
    "planes": {"help": "the aircraft register, as CSV or Parquet"},
    "airports": {"help": "the airports, as CSV or Parquet"},
    "carriers": {"help": "the carriers, as CSV or Parquet"},
    "table": {"help": "a training table made by build-table"},
    "model": {"help": "the model's folder"},
    "output": {
        "help": "the folder of the Parquet table to write; earlier output there is replaced"
    },
    "report": {
        "help": "the folder of the Parquet table to write with every delivered file's performance or failure"
    },
    "export": {
        "help": "the folder to write the MLlib pipeline to; an earlier export there is replaced"
    },
    "parts-as-one": {
        "action": "store_true",
        "help": "take a folder of part files for one delivery",
    },
    "penalties": {
        "nargs": "*",
        "type": float,
        "help": "the penalties of the linear candidates",
    },
    "l1-shares": {
        "nargs": "*",
        "type": float,
        "help": "the shares of L1 in each penalty, from 0 (ridge) to 1 (lasso)",
    },
    "depths": {
        "nargs": "*",
        "type": int,
        "help": "the tree depths of the boosted candidates",
    },
    "rounds": {
        "nargs": "*",
        "type": int,
        "help": "the numbers of trees of the boosted candidates",
    },
    "folds": {
        "type": int,
        "default": model_training.NUM_FOLDS,
        "help": "the number of cross-validation folds",
    },
    "fold-by": {
        "help": "an integer column, such as Month, whose remainder is the fold; folds are random without it"
    },
    "held-out-months": {
        "nargs": "+",
        "type": int,
        "default": model_upkeep.HELD_OUT_MONTHS,
        "help": "the months of the new flights on which the models are compared",
    },
    "year": {"type": int, "help": "the year to replay"},
    "stages": {"help": "the folder that holds the saved stages"},
    "candidate": {
        "choices": list(model_training.CANDIDATE_LEARNERS),
        "help": "the kind of model",
    },
    "sample": {"type": float, "help": "work on this fraction of the rows, such as 0.2"},
    "fill-values": {
        "help": "fill gaps with the values saved by learn-fill instead of fixed defaults"
    },
    "landing": {"help": "the folder in which new files arrive"},
    "folder": {"help": "the job's own folder, for everything that it writes"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "a query that list-queries shows",
    },
    "data": {"help": "a folder that holds the input tables as <table>.parquet"},
    "every": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
}

# Path options. An input option is treated as an output if the command lists it in ``writes``.
INPUT_OPTIONS = "files flights new_flights planes airports carriers table model fill_values data landing".split()
OUTPUT_OPTIONS = ("output", "report", "export", "stages", "folder")

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]
COMMANDS: dict[Command, tuple[Sequence[str], Sequence[str], Sequence[str]]] = {}


def register_command(
    *required: str, optional: Sequence[str] = (), writes: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = required, optional, writes
        return handler

    return register


@register_command("files", "output")
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load yearly CSV files into one typed Parquet table."""
    ingest.load_history(spark, args.files, args.output)


@register_command("files", optional=["output"])
def infer_schema(spark: SparkSession, args: Namespace) -> None:
    """Infer the type of each CSV column and report missing values."""
    _save_and_show(infer_types(CsvFiles.read(spark, args.files)), args.output)


@register_command("files", optional=["output"])
def check_files(spark: SparkSession, args: Namespace) -> None:
    """Validate delivered files against the flight schema; fail if any file is invalid."""
    status_df = ingest.check_deliveries(CsvFiles.read(spark, args.files))
    _save_and_show(status_df.filter("status != 'ok'"), args.output)
    if not status_df.filter("NOT file_passes").isEmpty():
        raise JobError("some files do not have the flight schema")


@register_command("files", optional=["output"])
def audit_values(spark: SparkSession, args: Namespace) -> None:
    """Count the malformed integer values in delivered files that a typed read would turn into nulls."""
    _save_and_show(
        audit_integers(CsvFiles.read(spark, args.files), INTEGER_COLUMNS).filter(
            "bad_count > 0"
        ),
        args.output,
    )


@register_command("files", "output")
def rescue_files(spark: SparkSession, args: Namespace) -> None:
    """Trim, cast and save all records from malformed deliveries."""
    write_table(ingest.rescue_deliveries(CsvFiles.read(spark, args.files)), args.output)


@register_command("flights", "planes", "airports", "carriers", "output")
def explore(spark: SparkSession, args: Namespace) -> None:
    """Run the exploratory data analysis and save the results as one table."""
    lookups = (
        inputs.read_planes(spark, args.planes),
        inputs.read_airports(spark, args.airports),
        inputs.read_carriers(spark, args.carriers),
    )
    with ingest.stored_flights(spark, args.flights) as flights:
        exploration.explore(flights, *lookups, args.output)


@register_command("flights", "planes", "airports", "output")
def build_table(spark: SparkSession, args: Namespace) -> None:
    """Build the training table."""
    training_table.build_from_files(
        spark, args.flights, args.planes, args.airports, args.output
    )


@register_command("flights", "planes", "airports", "stages")
def build_stages(spark: SparkSession, args: Namespace) -> None:
    """Build the training table at STAGES/training, resuming from any saved stages."""
    stage_store = StageStore(spark, args.stages)
    for report in training_table.build_in_stages(
        stage_store, args.flights, args.planes, args.airports
    ):
        print(*report, sep="\t")


@register_command("table", "output")
def learn_fill(spark: SparkSession, args: Namespace) -> None:
    """Compute each predictor's imputation value from the training table."""
    _save_and_show(
        learn_fill_values(read_table(spark, args.table), FILL_STRATEGIES), args.output
    )


@register_command("table", "model", "candidate", writes=["model"])
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit one candidate model on the full training table and save it."""
    model_training.train_model(spark, args.table, args.model, args.candidate)


@register_command(
    "table", "model", optional=["folds", "sample", "output"], writes=["model"]
)
def select_model(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate all candidate models, evaluate the best on held-out flights and save it."""
    options = {"fold_count": args.folds, "sample_fraction": args.sample}
    _save_and_show(
        model_training.select_model(spark, args.table, args.model, **options),
        args.output,
    )


@register_command(
    "table",
    "model",
    optional=[
        "penalties",
        "l1-shares",
        "depths",
        "rounds",
        "folds",
        "fold-by",
        "sample",
        "output",
    ],
    writes=["model"],
)
def search_grid(spark: SparkSession, args: Namespace) -> None:
    """Run a cross-validated hyperparameter grid search, then refit and save the best model."""
    grid_params = {
        name: getattr(args, name)
        for name in ("penalties", "l1_shares", "depths", "rounds")
    }
    grid = model_training.Grid(
        **{name: values for name, values in grid_params.items() if values is not None}
    )
    options = {
        "fold_count": args.folds,
        "fold_by": args.fold_by,
        "sample_fraction": args.sample,
    }
    scores = model_training.search_grid(spark, args.table, args.model, grid, **options)
    _save_and_show(scores, args.output)
    if scores.filter("chosen").isEmpty():
        raise JobError("no candidate could be validated")


@register_command(
    "flights",
    "new-flights",
    "planes",
    "airports",
    "table",
    "model",
    optional=["held-out-months", "output"],
    writes=["table", "model"],
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Rebuild TABLE with the new flights, and replace MODEL if retraining performs better on their held-out months."""
    lookups = inputs.read_planes(spark, args.planes), inputs.read_airports(
        spark, args.airports
    )
    with ingest.stored_flights(spark, args.flights) as history, ingest.stored_flights(
        spark, args.new_flights
    ) as new_flights:
        _save_and_show(
            model_upkeep.retrain_and_promote(
                history,
                new_flights,
                *lookups,
                args.table,
                args.model,
                args.held_out_months,
            ),
            args.output,
        )


@register_command("flights", "planes", "airports", "year", optional=["output"])
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Measure prediction error for each quarter of a year, using a model trained only on earlier flights."""
    lookups = inputs.read_planes(spark, args.planes), inputs.read_airports(
        spark, args.airports
    )
    with ingest.stored_flights(spark, args.flights) as flights:
        _save_and_show(model_upkeep.backtest(flights, *lookups, args.year), args.output)


@register_command("model", optional=["output"])
def explain_model(spark: SparkSession, args: Namespace) -> None:
    """Show a linear model's largest coefficients, or a tree model's most important features."""
    top_features = explain.top_features(
        spark, store.load_model(spark, args.model).model
    )
    _save_and_show(
        top_features.selectExpr("position", "* EXCEPT (position)"), args.output
    )


@register_command("model", "export")
def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model as an MLlib pipeline that Spark can load without this library."""
    store.export_model(spark, store.load_model(spark, args.model).model, args.export)


@register_command(
    "flights",
    "planes",
    "model",
    optional=["output", "report", "fill-values", "parts-as-one"],
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score new flights and report model performance; fail if a delivery is corrupt, rejected or empty."""
    fill_values = (
        load_fill_values(spark, args.fill_values) if args.fill_values else None
    )
    paths = args.flights, args.planes, args.model
    if inputs.is_parquet(spark, args.flights):
        scoring.score_table(
            spark, *paths, args.output or create_scratch_dir(spark), fill_values
        )
        return
    report = scoring.score_deliveries(
        spark, *paths, args.output, fill_values, parts_as_one=args.parts_as_one
    ).report
    _save_and_show(report, args.report)
    if failed_count := report.filter("status != 'ok'").count():
        raise JobError(f"{failed_count} of the deliveries could not be scored")


@register_command(
    "flights", "new-flights", "planes", "airports", "folder", optional=["parts-as-one"]
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Build the training table, select and save a model, and score the new flights with it."""
    paths = args.flights, args.new_flights, args.planes, args.airports, args.folder
    if end_to_end.train_then_score(
        spark, *paths, parts_as_one=args.parts_as_one
    ).isEmpty():
        raise JobError("none of the deliveries could be scored")


@register_command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:30}{query_fn.__doc__}")


@register_command("name", "data", optional=["output"])
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _save_and_show(QUERIES[args.name](spark, args.data), args.output)


@register_command("landing", "folder", optional=["every", "parts-as-one"])
def stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest CSV deliveries into one typed table as they arrive."""
    return DeliveredFlights(_target(spark, args), parts_as_one=args.parts_as_one).start(
        args.landing
    )


@register_command("landing", "folder", optional=["every"])
def stream_distinct(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a deduplicated table of incoming flight records."""
    return FlightDeduplicator(_target(spark, args)).start(
        read_flight_stream(spark, args.landing)
    )


@register_command("landing", "folder", "planes", "model", optional=["every"])
def stream_score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score flight records as they arrive."""
    flight_stream = read_flight_stream(spark, args.landing)
    planes = inputs.read_planes(spark, args.planes)
    return StreamingPredictor(_target(spark, args)).start(
        flight_stream, planes, args.model
    )


@register_command("landing", "folder", "planes", "model", optional=["every"])
def stream_errors(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor prediction error by flight date."""
    flight_stream = read_flight_stream(spark, args.landing)
    planes = inputs.read_planes(spark, args.planes)
    return DailyErrorMonitor(_target(spark, args)).start(
        flight_stream, planes, args.model
    )


@register_command("landing", "folder", "planes", optional=["every"])
def stream_coverage(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a running count of incoming flight records with missing aircraft data."""
    flight_stream = read_flight_stream(spark, args.landing)
    planes = inputs.read_planes(spark, args.planes)
    return PlaneCoverageMonitor(_target(spark, args)).start(flight_stream, planes)


@register_command("landing", "folder", "flights", optional=["every"])
def stream_routes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the route means of the historical FLIGHTS with incoming records."""
    flight_stream = read_flight_stream(spark, args.landing)
    history = inputs.read_flights(spark, args.flights)
    return RouteMeanMonitor(_target(spark, args)).start(flight_stream, history)


def build_parser() -> ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``args.run``."""
    parser = ArgumentParser(
        "arrivalcast",
        description="Prepare flights, train delay models and score new flights.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, (required, optional, writes) in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, writes=(*OUTPUT_OPTIONS, *writes))
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, or 1 after logging a ``JobError``."""
    args = build_parser().parse_args(argv)
    log_to_stderr()
    try:
        spark = SparkSession.getActiveSession() or start_session()
        input_paths = _collect_paths(
            args, *(option for option in INPUT_OPTIONS if option not in args.writes)
        )
        _validate_output_paths(spark, input_paths, _collect_paths(args, *args.writes))
        tune_shuffle_partitions(
            spark, sum(Location(spark, path).byte_count() for path in input_paths)
        )
        streaming_query = args.run(spark, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if streaming_query is not None:
        streaming_query.awaitTermination()
    return 0


def _collect_paths(args: Namespace, *options: str) -> list[str]:
    """Return all paths passed to the given options. A data directory becomes a glob matching its tables."""
    paths = []
    for option in options:
        if value := getattr(args, option, None):
            paths += (
                [get_table_path(value, "*")]
                if option == "data"
                else [value] if isinstance(value, str) else value
            )
    return paths


def _validate_output_paths(
    spark: SparkSession, input_paths: Sequence[str], output_paths: Sequence[str]
) -> None:
    """Reject an output whose canonical path equals, contains or is nested under an input or another output.

    An input written by Spark looks like previous output, so a mistyped path would overwrite it.
    """
    canonical_paths = {
        path: Location(spark, path).canonical_paths()
        for path in (*input_paths, *output_paths)
    }
    for index, target in enumerate(output_paths):
        for other in (*input_paths, *output_paths[:index]):
            if any(
                a.startswith(b) or b.startswith(a)
                for a, b in product(canonical_paths[target], canonical_paths[other])
            ):
                conflict = (
                    "both reading and writing"
                    if other in input_paths
                    else "two outputs"
                )
                raise StorageError(
                    f"{target} and {other} name the same place for {conflict}"
                )


def _target(spark: SparkSession, args: Namespace) -> StreamTarget:
    return StreamTarget(spark, args.folder, args.every)


def _save_and_show(df: DataFrame, output_path: str | None) -> None:
    """Save the full result if a path is given, and print the first rows sorted by the first two columns."""
    if output_path is not None:
        df = write_table(df, output_path)
    df.orderBy(*df.columns[:2]).show(MAX_DISPLAY_ROWS, truncate=False)

"""Credit-risk jobs on Spark. Paths may be on any file system that Spark can reach."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.features import build_feature_file
from creditloom.jobs.full_run import PipelineRun
from creditloom.jobs.ingest import to_loan_book, ingest_by_header, ingest_exports
from creditloom.jobs.profile import profile_book
from creditloom.jobs.scoring import score_loans
from creditloom.jobs.training import evaluate_saved_model, train_on_feature_file
from creditloom.jobs.validate import quarantine_loans
from creditloom.models.estimators import boosted_trees, random_forest
from creditloom.models.registry import resolve_model_dir
from creditloom.operators.splitting import describe_split
from creditloom.operators.validation import gate_report, rule_violations
from creditloom.plans.catalog import QUERIES
from creditloom.policy import LOAN_KEY
from creditloom.session import build_session
from creditloom.sources.csv_files import read_csv, read_lines
from creditloom.sources.tables import write_table
from creditloom.streaming.ingest import read_file_ledger, start_folder_ingestion

Command = Callable[[SparkSession, Namespace], DataFrame]

_ESTIMATORS = {"forest": random_forest, "boosted": boosted_trees}


def _get_provided_args(args: Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _build_estimator(args: Namespace) -> Estimator:
    return _ESTIMATORS[args.algorithm](**_get_provided_args(args, "trees", "max_depth"))


def _loans(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return read_csv(spark, args.input, LOAN_KEY, args.multi_line)
    if args.multi_line:
        raise ValueError("--multi-line needs --format csv")
    if args.format == "export":
        return to_loan_book(ingest_exports(spark, args.input, args.output).records)
    return to_loan_book(spark.read.parquet(args.input))


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into one table without a schema, each by its own header."""
    lines = read_lines(spark, args.input, args.multi_line)
    return ingest_by_header(lines, args.output).rejected.groupBy("reason").count()


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of headed CSV exports, and quarantine the lines that cannot be read."""
    return (
        ingest_exports(spark, args.input, args.output)
        .rejected.groupBy("reason")
        .count()
    )


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the exports that are new in a folder, each exactly once, and keep a ledger of files."""
    start_folder_ingestion(
        spark, args.input, args.output, args.every
    ).awaitTermination()
    return read_file_ledger(spark, args.output)


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the profiling reports of a loan book."""
    return profile_book(_loans(spark, args), args.output)["cohort_signals"]


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count rule violations, and write valid and invalid loans apart."""
    loans = _loans(spark, args)
    quarantine_loans(loans, args.output)
    return write_table(rule_violations(loans), args.output, "validation_report")


def features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the feature file of a loan book."""
    return gate_report(build_feature_file(_loans(spark, args), args.output))


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on a feature file, and save it."""
    trained = train_on_feature_file(
        spark,
        args.features,
        args.model_dir,
        _build_estimator(args),
        not args.strict,
        args.max_fit_rows,
    )
    return describe_split(spark, trained.split.quotas)


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure a saved model on its holdout."""
    return evaluate_saved_model(spark, args.model_dir, args.output)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score raw loans with a saved model, or with the one that a registry has deployed."""
    model_dir = resolve_model_dir(spark, args.model_dir)
    return score_loans(_loans(spark, args), model_dir, args.output, args.key)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from CSV exports to an evaluated model; a second call resumes an unfinished run."""
    return PipelineRun(
        spark, args.input, args.output, estimator=_build_estimator(args)
    ).run()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder; with --output, store its rows there as 'result'."""
    named = QUERIES[args.name]
    accepted = inspect.signature(named).parameters
    options = _get_provided_args(args, "model_dir", "every")
    if unusable := options.keys() - accepted.keys():
        raise ValueError(f"{args.name} takes no --{min(unusable).replace('_', '-')}")
    if args.model_dir:
        options["model_dir"] = resolve_model_dir(spark, args.model_dir)
    if "output" in accepted:
        options["output"] = args.output
    result = named(spark, args.data, **options)
    return write_table(result, args.output, "result") if args.output else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="creditloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=60, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(command: Command) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        return options

    stages = (
        ingest,
        load,
        follow,
        profile,
        validate,
        features,
        train,
        evaluate,
        score,
        run,
    )
    options = {command: add(command) for command in stages}
    for command in (ingest, load, follow, profile, validate, features, score, run):
        options[command].add_argument(
            "--input", required=True, help="file or folder to read"
        )
    for command in (profile, validate, features, score):
        options[command].add_argument(
            "--format",
            choices=("export", "csv", "parquet"),
            default="export",
            help="export: loan CSV, bad lines quarantined (default); csv: any headed CSV",
        )
    for command in (load, profile, validate, features, score):
        options[command].add_argument(
            "--multi-line",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    for command in (
        ingest,
        load,
        follow,
        profile,
        validate,
        features,
        evaluate,
        score,
        run,
    ):
        options[command].add_argument(
            "--output", required=True, help="folder to write in"
        )
    for command in (train, evaluate, score):
        options[command].add_argument(
            "--model-dir", required=True, help="folder of the model"
        )
    for command in (train, run):
        options[command].add_argument(
            "--algorithm", choices=_ESTIMATORS, default="forest"
        )
        options[command].add_argument("--trees", type=int)
        options[command].add_argument("--max-depth", type=int)
    options[score].add_argument(
        "--key", default=LOAN_KEY, help="column that identifies a row"
    )
    options[train].add_argument(
        "--features", required=True, help="feature folder, or a bare CSV"
    )
    options[train].add_argument(
        "--max-fit-rows",
        type=int,
        help="fit on a stratified sample of this many training rows",
    )
    options[train].add_argument(
        "--strict",
        action="store_true",
        help="refuse rows with nulls instead of setting them aside",
    )

    named = add(query)
    named.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    named.add_argument(
        "--data", required=True, help="folder with the <table>.parquet inputs"
    )
    named.add_argument("--output", help="folder to write in")
    named.add_argument(
        "--model-dir", help="a saved model to use instead of training one"
    )
    for streaming in (options[follow], named):
        streaming.add_argument(
            "--every", help="keep a stream running, such as every '5 minutes'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the process's exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, named in QUERIES.items():
            print(f"{name:<28}{inspect.getdoc(named).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args).show(args.show, truncate=60)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as refusal:
        print(f"creditloom: {refusal}", file=sys.stderr)
        return 1
    return 0

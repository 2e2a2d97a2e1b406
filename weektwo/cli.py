"""Command-line entry point for the jobs. Run with `python -m weektwo <command>` or spark-submit."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from weektwo.analytics.explanations import tree_outlines
from weektwo.learning.experiments import best_limits, cross_validate
from weektwo.operators.inputs import prepare_model_inputs
from weektwo.plans import exports, maintenance, retraining
from weektwo.plans.backfill import backfill
from weektwo.plans.labels import (
    IncompleteLabelsError,
    building,
    require_complete_labels,
)
from weektwo.plans.refresh import RefreshJob
from weektwo.queries import get_queries
from weektwo.session import create_local_session
from weektwo.settings import (
    FOLD_STRATEGIES,
    METRICS,
    QualityGate,
    TreeLimits,
    CohortScope,
    Settings,
    TrainingConfig,
    Windows,
)
from weektwo.sources.folders import materialize
from weektwo.sources.model_store import ModelStore
from weektwo.sources.report_table import CatalogReport, ReportTable
from weektwo.sources.tables import GameTables

_SHOWN_ROWS = 100


def _parse_iso_date(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a date of the form YYYY-MM-DD"
        ) from None


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if not name:
        raise ArgumentTypeError(f"{text!r} is not of the form TABLE=SCHEMA.NAME")
    return table, name


def _scope(args: Namespace) -> CohortScope:
    return CohortScope(args.app, args.language, args.start, args.end)


def _today(args: Namespace) -> date:
    return args.today or date.today()


def _windows(args: Namespace) -> Windows:
    return Windows(args.window_days, hide_late_purchases=args.hide_late_purchases)


def _training_from_args(args: Namespace) -> TrainingConfig:
    overrides = {
        f.name: value
        for f in fields(TrainingConfig)
        if (value := vars(args)[f.name]) is not None
    }
    return TrainingConfig(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
    )


def _has_tables(args: Namespace) -> bool:
    return bool(args.data or args.database or args.table)


def _tables(spark: SparkSession, args: Namespace) -> GameTables:
    if bool(args.data) == bool(args.database or args.table):
        raise SystemExit(
            "name the input either with --data, or with --database and --table"
        )
    if args.data:
        return GameTables.from_parquet(spark, args.data)
    return GameTables.from_catalog(spark, args.database, **dict(args.table))


def _report(spark: SparkSession, args: Namespace) -> ReportTable:
    if bool(args.report) == bool(args.report_table):
        raise SystemExit("name the report either with --report or with --report-table")
    return (
        ReportTable(spark, args.report)
        if args.report
        else CatalogReport(spark, args.report_table)
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a report table and model store from the existing tables, as of --today."""
    tables = _tables(spark, args)
    store = ModelStore(spark, args.models)
    report = ReportTable(spark, args.report, args.editions_apart_from)
    if report.folder.names() or store.folder.names():
        raise SystemExit("--report and --models must be new or empty folders")
    with building(report, CohortScope(), _today(args), _windows(args)):
        report.append(tables.table("stored_report"))
    store.add(tables.table("saved_models"), tables.table("tree_nodes"))
    if args.report_table:
        report.register(args.report_table)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the daily job: build, score and store cohorts, and retrain if the quality gate fails."""
    job = RefreshJob(
        _tables(spark, args),
        _report(spark, args),
        ModelStore(spark, args.models),
        CohortScope(args.app, args.language, args.start, args.end or args.start),
        _today(args),
        Settings(
            _windows(args),
            QualityGate(args.min_score, args.max_omission),
            _training_from_args(args),
        ),
        args.run_name,
    )
    job.run()
    return job.run_record()


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite cohorts in the report table with a fresh, unscored build."""
    tables = _tables(spark, args)
    report = _report(spark, args)
    maintenance.rebuild_cohorts(
        tables, report, _scope(args), _today(args), _windows(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild every date from --start to one window before today, resuming an interrupted run."""
    return backfill(
        _tables(spark, args),
        _report(spark, args),
        args.start,
        _today(args),
        _windows(args),
        app=args.app,
        language=args.language,
        run_name=args.run_name,
    ).orderBy("install_date")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Store the latest models' predictions in the report table."""
    models = ModelStore(spark, args.models).models()
    maintenance.score_stored_rows(_report(spark, args), models, _scope(args))


def _publish(
    spark: SparkSession, args: Namespace, cohorts: list[retraining.Cohort]
) -> DataFrame:
    return retraining.retrain_on_complete_labels(
        _report(spark, args),
        ModelStore(spark, args.models),
        cohorts,
        _today(args),
        Settings(_windows(args), training=_training_from_args(args)),
        _tables(spark, args) if _has_tables(args) else None,
    ).summary(spark)


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a new model version for one app and language."""
    return _publish(
        spark, args, [retraining.Cohort(args.app, args.language, args.before)]
    )


def _first_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a first model for every app and language that has history but no model."""
    report_df = _report(spark, args).read()
    store = ModelStore(spark, args.models)
    return _publish(
        spark,
        args,
        retraining.find_cohorts_without_model(report_df, store, args.before),
    )


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate a parameter grid on the history before a date and print the best candidate."""
    report = _report(spark, args)
    training = _training_from_args(args)
    history = training.history(args.app, args.language, args.before)
    require_complete_labels(report, history, _windows(args))
    results = materialize(
        cross_validate(prepare_model_inputs(report.cohorts(history)), training), "grid"
    )
    if best := best_limits(results):
        print("Best: --depths {} --leaf-caps {} --min-split-permilles {}".format(*best))
    return results.orderBy("rank_test_score", *TreeLimits._fields)


def _outline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a readable outline of every model version to the model store."""
    store = ModelStore(spark, args.models)
    outlines = store.store_outlines(
        tree_outlines(_report(spark, args).read(), store.models())
    )
    return outlines.orderBy(outlines.model_id.desc(), "line_no")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write report rows as sorted, pipe-delimited text."""
    exports.export_report(_report(spark, args).cohorts(_scope(args)), args.out)


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on --data and show the first rows, or write all rows to --out."""
    result = get_queries()[args.name](spark, args.data)
    if args.out is None:
        return result
    result.write.parquet(args.out)
    return None


_OPTIONS = {
    "data": dict(help="folder of the input tables"),
    "database": dict(help="catalog schema of the input tables, in place of --data"),
    "table": dict(
        type=_parse_table_mapping,
        action="append",
        default=[],
        metavar="TABLE=SCHEMA.NAME",
        help="an input table's name in the catalog; may be repeated",
    ),
    "report": dict(help="folder of the report table"),
    "report-table": dict(
        metavar="SCHEMA.NAME", help="the report table's name in the catalog"
    ),
    "editions-apart-from": dict(
        type=_parse_iso_date,
        default=date.min,
        help="keep the editions of earlier dates in shared files",
    ),
    "models": dict(help="folder of the model store"),
    "out": dict(help="new folder to write to"),
    "name": dict(
        choices=sorted(get_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "app": dict(help="app name"),
    "language": dict(help="puzzle language"),
    "start": dict(type=_parse_iso_date, help="first install date"),
    "end": dict(type=_parse_iso_date, help="last install date"),
    "before": dict(type=_parse_iso_date, help="train on the cohorts before this date"),
    "today": dict(
        type=_parse_iso_date, help="run as of this date instead of the current one"
    ),
    "run-name": dict(
        help="resume the run of this name, or start afresh; today's date by default"
    ),
    "window-days": dict(type=int, default=Windows.days, help="length of each window"),
    "hide-late-purchases": dict(
        action="store_true", help="ignore purchases after the observation"
    ),
    "min-score": dict(
        type=float, default=QualityGate.min_score, help="least accuracy that passes"
    ),
    "max-omission": dict(
        type=float, default=QualityGate.max_omission, help="most omission that passes"
    ),
    "lookback-days": dict(
        type=int, default=TrainingConfig.lookback_days, help="length of the history"
    ),
    "test-share": dict(
        type=float, default=TrainingConfig.test_share, help="share of rows held out"
    ),
    "seed": dict(
        type=int, default=TrainingConfig.seed, help="seed of the holdout and the folds"
    ),
    "depths": dict(type=int, nargs="+", help="depth limits to try"),
    "leaf-caps": dict(
        type=int, nargs="+", help="limits on the number of leaves to try"
    ),
    "min-split-permilles": dict(
        type=int, nargs="+", help="least thousandths of the rows to split"
    ),
    "scoring": dict(choices=METRICS, help="metric by which candidates are ranked"),
    "folds": dict(type=int, help="number of folds"),
    "fold-by": dict(
        choices=FOLD_STRATEGIES,
        help="balance the labels, or keep each user in one fold",
    ),
    "tie-tolerance": dict(type=float, help="mean scores this close share a rank"),
}
_TABLE_OPTIONS = "data database table"
_REPORT_OPTIONS = "report report-table"
_WINDOW_OPTIONS = "window-days hide-late-purchases"
_TRAINING_OPTIONS = " ".join(
    field.name.replace("_", "-") for field in fields(TrainingConfig)
)
_BUILD_OPTIONS = f"{_TABLE_OPTIONS} {_REPORT_OPTIONS} today {_WINDOW_OPTIONS}"

# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "adopt": (
        _adopt,
        "report models",
        f"{_TABLE_OPTIONS} report-table editions-apart-from today {_WINDOW_OPTIONS}",
    ),
    "refresh": (
        _refresh,
        "models start",
        f"end app language {_BUILD_OPTIONS} run-name min-score max-omission {_TRAINING_OPTIONS}",
    ),
    "rebuild": (_rebuild, "start end", f"app language {_BUILD_OPTIONS}"),
    "backfill": (_backfill, "start", f"app language {_BUILD_OPTIONS} run-name"),
    "score": (_score, "models", f"{_REPORT_OPTIONS} app language start end"),
    "retrain": (
        _retrain,
        "models app language before",
        f"{_BUILD_OPTIONS} {_TRAINING_OPTIONS}",
    ),
    "first-models": (
        _first_models,
        "models before",
        f"{_BUILD_OPTIONS} {_TRAINING_OPTIONS}",
    ),
    "tune": (
        _tune,
        "app language before",
        f"{_REPORT_OPTIONS} {_WINDOW_OPTIONS} {_TRAINING_OPTIONS}",
    ),
    "outline": (_outline, "models", _REPORT_OPTIONS),
    "export": (_export, "out", f"{_REPORT_OPTIONS} app language start end"),
    "query": (_query, "data name", "out"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weektwo", description="Retention reports and churn models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _get_spark_session() -> SparkSession:
    if active := SparkSession.getActiveSession():
        return active
    # spark-submit sets this variable and supplies the cluster configuration.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("weektwo").getOrCreate()
    return create_local_session(os.cpu_count() or 1)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weektwo").setLevel(logging.INFO)
    try:
        summary = args.run(_get_spark_session(), args)
    except IncompleteLabelsError as error:
        raise SystemExit(str(error)) from None
    if summary is not None:
        summary.show(_SHOWN_ROWS, truncate=False)

"""Command-line entry points for all jobs.

The exit status is 0 on success, 1 if a gate or check failed or drift was found, and 2 if the job
could not run because of its inputs or settings.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from holdfast.errors import HoldfastError
from holdfast.plans import (
    encode,
    evaluate,
    ingest,
    monitor,
    past_runs,
    prepare,
    report,
    retrain,
    score,
    status,
    train,
)
from holdfast.plans.outcome import JobResult
from holdfast.queries.catalogue import QUERIES
from holdfast.session import build_session
from holdfast.settings import load_settings
from holdfast.sources import files
from holdfast.sources.registry import Registry
from holdfast.sources.tables import save
from holdfast.streaming import exports, production, risk, traffic


def run_query(spark: SparkSession, name: str, data: str, out: str) -> JobResult:
    """Run a predefined query on a directory of tables and save the result."""
    return JobResult(save(QUERIES[name](spark, data), out, name))


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "load-exports": ingest.load_exports,
    "ingest": ingest.ingest_lines,
    "merge": ingest.merge_deliveries,
    "audit": ingest.audit_export,
    "prepare": prepare.prepare_data,
    "check-data": prepare.check_data,
    "fit-scales": encode.standardize,
    "list-slots": encode.list_slots,
    "encode": encode.encode_records,
    "weigh": encode.weigh_classes,
    "oversample": encode.balance_classes,
    "train": train.train_and_register,
    "fit-weights": train.fit_weights,
    "tune": train.tune_penalty,
    "evaluate": evaluate.evaluate_and_promote,
    "check-model": evaluate.check_model,
    "retrain": retrain.retrain,
    "retrain-on-drift": retrain.retrain_on_drift,
    "log-runs": past_runs.log_run_metrics,
    "gate-runs": past_runs.gate_runs,
    "register-winners": past_runs.register_winners,
    "promote-staged": past_runs.promote_staged,
    "validate-requests": score.validate_requests,
    "list-violations": score.list_violations,
    "extract-features": score.extract_features,
    "score-requests": score.score_requests,
    "serve-stage": score.serve_stage,
    "score-table": score.score_table,
    "score-customers": score.score_customers,
    "check-drift": monitor.check_drift,
    "backfill-drift": monitor.backfill_drift,
    "report": report.write_report,
    "generate": monitor.generate_population,
    "stream-exports": exports.prepare_deliveries,
    "stream-score": traffic.score_arrivals,
    "stream-rejections": traffic.count_rejections,
    "stream-risk-counts": risk.count_risks,
    "stream-latest-risk": risk.track_customers,
    "stream-missing": production.count_missing,
    "stream-drift": production.watch_drift,
    "show-model": status.show_model,
    "show-runs": status.show_runs,
    "show-metrics": status.show_metrics,
    "show-drift": status.show_drift,
    "query": run_query,
}

# Each job parameter listed here is exposed as a `--<parameter>` option on the job's subcommand.
OPTIONS = {
    "export": {
        "help": "the raw customer export: a Parquet table, or CSV files with a header"
    },
    "lines": {"help": "the table of delivered CSV lines"},
    "data": {
        "help": "a folder of tables, such as train_set.parquet and test_set.parquet"
    },
    "requests": {"help": "the table of raw scoring calls"},
    "live": {"help": "the table of production records"},
    "log": {"help": "the table of served predictions"},
    "run_scores": {
        "help": "the table of labels and scores that training runs have left"
    },
    "reference": {"help": "the table to compare with, usually the train table"},
    "current": {"help": "the table to check"},
    "registry": {"help": "the folder of the model registry"},
    "out": {"help": "the folder to write to"},
    "results": {"help": "a folder that an earlier job wrote to"},
    "rows": {
        "help": "how many customers to generate (default: %(default)s)",
        "type": int,
    },
    "sample_rows": {
        "help": "check only a sample of this many current rows",
        "type": int,
    },
    "version_no": {
        "help": "the version to evaluate, instead of the candidate",
        "type": int,
    },
    "last": {"help": "how many runs to list (default: %(default)s)", "type": int},
    "models": {"help": "the folder in which training rounds have saved their models"},
    "model_names": {
        "help": "the models to serve, instead of the configured one",
        "nargs": "+",
    },
    "multiline": {"help": "quoted fields may hold line breaks", "action": "store_true"},
    "name": {"help": "the query to run", "choices": sorted(QUERIES), "metavar": "NAME"},
    "settings": {"help": "a TOML file that overrides the default settings"},
    "force": {"help": "redo work that is up to date", "action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser("holdfast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=help_text.partition("\n")[0], description=help_text
        )
        parameters = inspect.signature(job).parameters
        for option in filter(OPTIONS.__contains__, parameters):
            flag = f"--{option.replace('_', '-')}"
            default = parameters[option].default
            required = default is inspect.Parameter.empty
            subparser.add_argument(
                flag, required=required, default=default, **OPTIONS[option]
            )
        if "registry" in parameters:
            help_text = (
                "a folder of exported model tables that a new registry starts from"
            )
            subparser.add_argument("--exported-models", help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report as JSON and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        if isinstance(options.get("settings"), str):
            options["settings"] = load_settings(options["settings"])
        spark = build_session(f"holdfast {command}")
        if "registry" in options:
            exported_models = options.pop("exported_models")
            options["registry"] = Registry(spark, options["registry"], exported_models)
        result = COMMANDS[command](spark, **options)
    except HoldfastError as error:
        print(f"holdfast {command}: {error}", file=sys.stderr)
        return 2
    if result.report:
        print(files.to_json(result.report))
    if result.failure:
        print(f"holdfast {command}: {result.failure}", file=sys.stderr)
    return 1 if result.failure else 0

"""Run any job from the command line: ``python -m starcast JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starcast.plans import (
    audits,
    baseline,
    campaigns,
    cohort,
    evaluation,
    facts,
    features,
    feedback,
    history,
    loading,
    scoring,
    study,
    tuning,
)
from starcast.session import build_session
from starcast.sources.csv_feeds import CsvOptions
from starcast.streaming import cohort_refresh, items, requests, review_files

_TABLE_MODULES = (loading, facts, cohort, audits, features)
_MODEL_MODULES = (
    study,
    baseline,
    evaluation,
    tuning,
    history,
    scoring,
    feedback,
    campaigns,
)
_STREAMING_MODULES = (requests, items, review_files, cohort_refresh)


def _parse_row_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_feed_paths(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


# argparse settings for each optional job parameter.
_OPTIONS = {
    "out_dir": {
        "help": "folder for the job's tables, models and progress; without it they are not kept"
    },
    "model_dir": {"help": "folder of the published model"},
    "search_dir": {"help": "folder in which the searches saved their winners"},
    "n_trials": {"type": int, "help": "number of settings to try per search"},
    "max_fit_rows": {
        "type": _parse_row_limit,
        "metavar": "N|all",
        "help": "most train rows to fit a model on",
    },
    "concurrent_fits": {
        "type": int,
        "help": "number of models that a search fits at the same time",
    },
    "cutoff": {
        "metavar": "TIME",
        "help": "requests before this time are learned from, later ones decide",
    },
    "interval": {
        "help": "keep running, and look for new files this often, e.g. '1 minute'"
    },
    "load_starts": {
        "nargs": "+",
        "metavar": "DAY",
        "help": "the days on which the second and later loads begin",
    },
}
# argparse settings for the fields of the ``csv`` parameter.
_CSV_OPTIONS = {
    "feed_paths": {
        "type": _parse_feed_paths,
        "metavar": "FEED=PATH,...",
        "help": "each feed's file or folder in data_dir",
    },
    "date_format": {"help": "form of the order dates, e.g. 'dd/MM/yyyy HH:mm:ss'"},
    "split_files": {
        "action": "store_true",
        "help": "let many tasks read each file; needs balanced quotes",
    },
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = (*_TABLE_MODULES, *_MODEL_MODULES, *_STREAMING_MODULES)
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict positive reviews from shop data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of the source tables or CSV exports"
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            for option, kwargs in (
                _CSV_OPTIONS if parameter == "csv" else {parameter: _OPTIONS[parameter]}
            ).items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print if it is not saved",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    name, save_path, show_limit = (args.pop(key) for key in ("job", "save", "show"))
    if csv_options := {
        option: args.pop(option) for option in _CSV_OPTIONS if option in args
    }:
        args["csv"] = CsvOptions(**csv_options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)

    result = jobs()[name](build_session(f"starcast {name}"), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_limit, truncate=False)

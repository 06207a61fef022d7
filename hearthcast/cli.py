"""Command-line entry point for running jobs: ``python -m hearthcast JOB DATA_DIR [OUT_DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from hearthcast.jobs import JOBS
from hearthcast.model.training import Settings
from hearthcast.session import session_builder
from hearthcast.sources.panel_files import AmbiguousPanelError
from hearthcast.sources.schemas import SchemaError
from hearthcast.sources.tables import materialize, write_table
from hearthcast.streaming.batches import Pace


def _add_subcommand(subparsers, job: Callable) -> None:
    """Add a job's subcommand, deriving help from its docstring and options from its signature."""
    description = inspect.getdoc(job).replace("``", "")
    parameters = inspect.signature(job).parameters
    subparser = subparsers.add_parser(
        job.__name__,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "data_dir", help="folder with the input tables, or a stored panel"
    )
    if "out_dir" in parameters:
        subparser.add_argument(
            "out_dir", help="folder for the tables that the job stores"
        )
    else:
        subparser.add_argument(
            "out_dir", nargs="?", help="folder in which to store the result"
        )
    if "epochs" in parameters:
        epochs = parameters["epochs"].default
        subparser.add_argument(
            "--epochs", type=int, default=epochs, help=f"default: {epochs}"
        )
    if "before" in parameters:
        subparser.add_argument(
            "--before",
            type=datetime.fromisoformat,
            metavar="MOMENT",
            help="use only the updates issued before this, such as 2026-02-01T00:00Z",
        )
    if "settings" in parameters:
        subparser.add_argument(
            "--rows-per-network",
            type=int,
            default=Settings.rows_per_network,
            metavar="N",
            help="train rows for each of the networks that an epoch averages; default: %(default)s",
        )
    if "model" in parameters:
        subparser.add_argument(
            "--model",
            metavar="TABLE",
            help="stored networks to use, such as work/tuned_model",
        )
    if "pace" in parameters:
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running and look for new files this often, such as '5 minutes'",
        )
        subparser.add_argument(
            "--compact",
            action="store_true",
            help="at the end, resolve the stored batches into one",
        )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = argparse.ArgumentParser(
        prog="hearthcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs.values():
        _add_subcommand(subparsers, job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthcast").setLevel(logging.INFO)

    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "settings" in parameters:
        job_kwargs["settings"] = Settings(rows_per_network=args.rows_per_network)
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.every, compact=args.compact)
    try:
        result = args.job(session_builder().getOrCreate(), **job_kwargs)
    except (
        AmbiguousPanelError,
        FileExistsError,
        FileNotFoundError,
        SchemaError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if "out_dir" not in parameters:
        # Materialize first so that show() and count() don't compute the result twice.
        path = f"{args.out_dir}/{args.job.__name__}"
        result = write_table(result, path) if args.out_dir else materialize(result)
    result.show(args.show)
    print(f"{result.count()} rows")

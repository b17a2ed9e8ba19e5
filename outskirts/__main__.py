"""Find and explain the unusual rows of a folder of CSV files or a Parquet table, and write reports on them."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from outskirts import InputError, Settings, build_session, detect_anomalies

log = logging.getLogger("outskirts")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outskirts", description=__doc__)
    parser.add_argument(
        "input", help="a folder of CSV files, or with --parquet a Parquet table"
    )
    parser.add_argument("output", help="the folder for the reports")
    parser.add_argument(
        "--parquet", action="store_true", help="read the input as a Parquet table"
    )
    parser.add_argument(
        "--key", help="a column that identifies and orders the rows of a Parquet table"
    )
    parser.add_argument(
        "--columns",
        nargs="+",
        help="the columns to make features of (default: all but the key)",
    )
    parser.add_argument(
        "--work-dir",
        help="keep finished stages here, so that a stopped run can be resumed",
    )
    parser.add_argument(
        "--ordered",
        action="store_true",
        help="write the reports in the order of the input",
    )
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        kwargs_by_type = {bool: {"action": "store_true"}, tuple: {"nargs": "+"}}
        group.add_argument(
            "--" + setting.name.replace("_", "-"),
            default=setting.default,
            help=setting.metadata["meaning"] + " (default: %(default)s)",
            **kwargs_by_type.get(
                type(setting.default), {"type": type(setting.default)}
            ),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            **{
                setting.name: getattr(args, setting.name)
                for setting in fields(Settings)
            }
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    source = spark.read.parquet(args.input) if args.parquet else args.input
    try:
        run = detect_anomalies(
            spark,
            source,
            args.output,
            settings,
            key=args.key,
            columns=args.columns,
            work_dir=args.work_dir,
            ordered=args.ordered,
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    log.info(
        "The reports are in %s, and the model is in %s", args.output, run.model_dir
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())

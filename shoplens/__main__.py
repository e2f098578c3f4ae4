"""Run one job or query: `python -m shoplens NAME --data DIR [--out DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from shoplens.catalog import JOBS
from shoplens.session import build_session
from shoplens.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, write its result to `results/<name>` in the output directory, and show the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.name]
    try:
        job_kwargs = _parse_job_arguments(job, dict(args.option))
    except ValueError as error:
        parser.error(f"{args.name} {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplens").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    output_folder = OutputFolder.open(spark, args.out)
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = output_folder.root
    result_df = output_folder.write(
        f"results/{args.name}", job(spark, args.data, **job_kwargs)
    )
    if args.csv:
        output_folder.write_csv(f"results/{args.name}_csv", result_df)
    result_df.show(args.rows)


def _parse_job_arguments(job: Callable, raw_options: dict[str, str]) -> dict:
    """Parse string options into keyword arguments. Keys may be job parameters or fields of the job's `options`."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    option_fields = vars(defaults["options"]) if "options" in defaults else {}
    supported = {
        name: default
        for name, default in defaults.items()
        if isinstance(default, int | float | str)
    } | option_fields
    if unknown := [name for name in raw_options if name not in supported]:
        raise ValueError(
            f"has no option {unknown[0]}; it has: {', '.join(supported) or 'none'}"
        )
    job_kwargs = {
        name: _parse_value(text, like=supported[name])
        for name, text in raw_options.items()
    }
    if option_fields:
        overrides = {
            name: job_kwargs.pop(name) for name in raw_options if name in option_fields
        }
        job_kwargs["options"] = replace(defaults["options"], **overrides)
    return job_kwargs


def _parse_value(text: str, like: object) -> object:
    """Parse `text` as the type of the default `like`. Tuples are comma-separated; a `None` default implies int."""
    if isinstance(like, tuple):
        return tuple(name for name in text.split(",") if name)
    return int(text) if like is None else type(like)(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shoplens",
        epilog=f"jobs and queries:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the names listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    parser.add_argument(
        "--out",
        help="folder for tables and reports (default: a new one in spark.checkpoint.dir)",
    )
    parser.add_argument(
        "--csv", action="store_true", help="also keep the result as CSV"
    )
    parser.add_argument(
        "--option", help="a parameter of the job, such as seed=7", **key_value_kwargs
    )
    parser.add_argument(
        "--conf",
        help="a setting of the session, such as spark.shoplens.fullSearch=true",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--master", help="Spark master (default: as given to spark-submit, else local)"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="number of result rows to show"
    )
    return parser


if __name__ == "__main__":
    main()

"""Run one named job from the command line.

    python -m capflow JOB --data DIR [--param NAME=VALUE ...] [--show N | --write DIR]

``--param`` passes keyword arguments such as ``start=2026-01-01``, ``threshold=0.8`` or
``output_dir=/warehouse/etf``.  ``--write`` saves the returned rows as zstd Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from capflow import jobs
from capflow.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, value in vars(jobs).items()
        if inspect.isfunction(value) and not name.startswith("_") and value.__module__ == jobs.__name__
    )


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="capflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--data", required=True, help="folder of landed feed tables")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE keyword argument of the job")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    output = parser.add_mutually_exclusive_group()
    output.add_argument("--show", type=int, default=20, help="print this many rows")
    output.add_argument("--write", help="write the rows as Parquet to this folder")
    args = parser.parse_args(argv)

    params = dict(item.split("=", 1) for item in args.param)
    spark = build_session(args.master, f"capflow-{args.job}")
    frame = getattr(jobs, args.job)(spark, args.data, **{key: _value(value) for key, value in params.items()})
    if args.write:
        frame.write.mode("errorifexists").option("compression", "zstd").parquet(args.write)
    else:
        frame.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run a named job over a data folder: ``python -m stockpulse JOB DATA_DIR [--out PATH] [--show N]``.

Keyword parameters of the job (periods, as-of days, lists) are passed as
``--param name=value``; list values are comma-separated.
"""

from __future__ import annotations

import argparse
import inspect

from stockpulse.jobs import JOBS
from stockpulse.session import build_session


def _value(job, name: str, text: str):
    default = inspect.signature(job).parameters[name].default
    if isinstance(default, (list, tuple)) or name in ("branches", "workers"):
        return [v for v in text.split(",") if v] if text else []
    if isinstance(default, int) and not isinstance(default, bool):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockpulse", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(job, name, text)
    spark = build_session(f"stockpulse-{args.job}", master=args.master)
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

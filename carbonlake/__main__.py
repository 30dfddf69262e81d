"""Run one job from the command line.

    python -m carbonlake JOB LANDING_DIR [--out PATH] [--master local[8]] [--param k=v ...]

The job's result is shown (first rows) or, with ``--out``, written as
Parquet.  Jobs are the functions of ``carbonlake.queries``.
"""

from __future__ import annotations

import argparse
import ast

from carbonlake.queries import analytics, audits, core, landing, loads, profiling, streams
from carbonlake.session import build_session

MODULES = (core, loads, landing, audits, analytics, profiling, streams)


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="python -m carbonlake", description=__doc__.split("\n\n")[0])
    ap.add_argument("job")
    ap.add_argument("landing_dir")
    ap.add_argument("--out", help="write the result as Parquet to this path")
    ap.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    ap.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.landing_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run one job over a data folder.

    python -m tripworks list
    python -m tripworks JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name such as ``monthly_zone_revenue``; DATA_DIR holds the
tables as ``<table>.parquet``.  With ``--out`` the result is written as
Parquet (replacing PATH); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

#: Modules whose ``<name>_job(spark, data_dir)`` functions can be run.
JOB_MODULES = ["models", "reports", "dispatch", "fleets", "demand", "warehouse", "cleaning", "landing", "users",
               "scoring", "database"]


def jobs() -> dict:
    """Job name -> function of (spark, data_dir), over all plan modules."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"tripworks.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripworks", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; try 'list'")
    from tripworks.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of tables.

    python -m dealsight JOB DATA_DIR [--out FOLDER] [--show N] [--master URL]
    python -m dealsight --list

A job is any function of ``dealsight.plans`` that takes ``(spark, root)``. With
``--out`` the result is written as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import analysis, catalog, companies, dealflow, decks, documents, investors, pages, retrieval, streams
from .session import build_session

MODULES = [companies, dealflow, investors, documents, pages, retrieval, analysis, decks, streams, catalog]


def jobs() -> dict:
    """Every public plan function whose first parameters are ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_default:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dealsight", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {doc}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR: {args.job}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()

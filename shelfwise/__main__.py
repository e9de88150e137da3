"""Command line: run one job over a folder of shop tables.

    python -m shelfwise list
    python -m shelfwise run top_selling_books /data/shop [--as-of 2025-12-27] [--out /data/out] [--show 20]

``run`` writes the job's result as Parquet under ``--out`` (a new folder
per run) or prints the first rows with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise.plans import jobs, suites


def registry() -> dict:
    found = {}
    for module in (jobs, suites):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "path"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data")
    run.add_argument("--as-of")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(registry()):
            print(name)
        return
    from shelfwise.session import build_session, fresh_folder

    conf = {"spark.shelfwise.asOf": args.as_of} if args.as_of else {}
    if args.out:
        conf["spark.shelfwise.outputDir"] = args.out
    spark = build_session(f"shelfwise-{args.job}", master=args.master, conf=conf)
    result = registry()[args.job](spark, args.data)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        target = fresh_folder(spark, args.job)
        result.write.parquet(target)
        print(target)


if __name__ == "__main__":
    main()

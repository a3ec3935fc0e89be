"""Run one ready-made job from the command line and write its result.

    spark-submit --py-files ledgerspark.zip -m ledgerspark JOB LEDGER_FOLDER OUTPUT_FOLDER \\
        [--param name=value ...] [--format parquet|csv|json] [--unique-rows] [--lines-table PATH]

Parameter values are read as JSON when they parse (numbers, lists, null),
else as text; dates are given as ISO text. Without OUTPUT_FOLDER ('-'), the
first rows are shown instead.
"""

from __future__ import annotations

import argparse
import json

from ledgerspark.plans import operations, reports, storage
from ledgerspark.session import get_session
from ledgerspark.sources.ledger import Ledger

MODULES = (reports, operations, storage)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="ledgerspark", description=__doc__.split("\n\n")[0])
    ap.add_argument("job")
    ap.add_argument("ledger")
    ap.add_argument("output", nargs="?", default="-")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    ap.add_argument("--unique-rows", action="store_true", help="the fact tables hold no repeated rows")
    ap.add_argument("--lines-table", help="journal lines from a company/year partitioned table")
    args = ap.parse_args(argv)
    params = {}
    for p in args.param:
        name, _, text = p.partition("=")
        params[name] = _value(text)
    spark = get_session()
    ledger = Ledger(spark, args.ledger, unique_rows=args.unique_rows, lines_table=args.lines_table)
    df = find_job(args.job)(spark, ledger, **params)
    if args.output == "-":
        df.show(50, truncate=False)
    else:
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)


if __name__ == "__main__":
    main()

"""Run one report from the command line and write or show its result.

    python -m hisaab REPORT ROOT [--out PATH] [--format parquet|csv] [--param key=value ...]

REPORT is a report name such as ``fiscal_year_totals`` or
``portfolio_value_history``; ROOT is the folder of stored tables. Without
``--out`` the first rows are shown. ``--list`` prints the report names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from hisaab.plans import budget, dashboard, ledger, market, portfolio, registers, splits
from hisaab.session import build_session
from hisaab.streaming import live

_MODULES = [ledger, splits, budget, portfolio, market, registers, dashboard]
_STREAMS = {
    "ledger_live_totals": live.run_ledger_live_totals,
    "live_category_totals": live.run_live_category_totals,
    "live_holdings": live.run_live_holdings,
    "live_pending_debt": live.run_live_pending_debt,
    "form_stream_to_ledger": live.run_form_stream_to_ledger,
    "budget_edit_stream": live.run_budget_edit_stream,
}


def reports() -> dict:
    """Every report of the plans modules: public functions of (spark, root, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame)):
                found[name] = fn
    found.update(_STREAMS)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hisaab", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.root:
        parser.error(f"unknown report {args.report!r} or missing ROOT (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    report = available[args.report]
    unknown = set(params) - set(inspect.signature(report).parameters)
    if unknown:
        parser.error(f"{args.report} takes no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = report(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

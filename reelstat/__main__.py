"""Run a named query or job and write its result.

    spark-submit --py-files reelstat.zip -m reelstat core_transform_job --root /data/landing --out /data/out/report

The result is written as Parquet to ``--out`` (or shown when omitted).
"""

from __future__ import annotations

import argparse
import inspect

from reelstat.plans import checks, core, dashboard, dashboard_import, enrichment, jobs, landed, recommendations
from reelstat.session import build_session
from reelstat.streaming import ratings as streaming

#: Queries whose rows decide whether a run was good: the command fails after writing them.
GATES = {"core_quality_gate": "not passed", "reconcile_published": "not passed", "full_refresh_job": "status = 'failed'"}
MODULES = (core, enrichment, dashboard, checks, jobs, landed, dashboard_import, recommendations, streaming)


def available() -> dict:
    """Public functions of the plan modules that need only (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            if [p.name for p in params if p.default is p.empty] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    names = available()
    parser = argparse.ArgumentParser(prog="reelstat", description=__doc__)
    parser.add_argument("query", choices=sorted(names))
    parser.add_argument("--root", required=True, help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    result = names[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    if args.query in GATES:
        rows = spark.read.parquet(args.out) if args.out else result
        failed = rows.where(GATES[args.query]).count()
        if failed:
            raise SystemExit(f"{args.query}: {failed} check(s) failed")


if __name__ == "__main__":
    main()

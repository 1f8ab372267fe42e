"""Run one job from the command line.

    python -m faena cost_plan.labour_cost_plan /data/planning --out /data/reports/costs
    spark-submit --py-files faena.zip faena/__main__.py sku_plan.type_farm_grid /data/planning

The job is ``<module>.<function>`` of ``faena.plans`` (for instance
``lookups.validate_rates`` or ``history.cost_history_backfill``) and is
called with the session and the folder of input tables, plus
``--snapshot`` when given.  With ``--out`` the result is written there as
parquet (replacing what was there); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from faena.session import build_session


def resolve(job: str):
    """The plan function named ``<module>.<function>``."""
    module, _, name = job.partition(".")
    if not module or not name or name.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function>, for instance "
                         f"cost_plan.labour_cost_plan, not {job!r}")
    try:
        func = getattr(importlib.import_module(f"faena.plans.{module}"), name)
    except (ImportError, AttributeError):
        raise SystemExit(f"no job {job!r} in faena.plans") from None
    if not callable(func):
        raise SystemExit(f"{job!r} is not a job")
    return func


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faena", description="Run one faena job.")
    parser.add_argument("job", help="<module>.<function> of faena.plans")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--snapshot", help="planning snapshot date (YYYY-MM-DD); latest if absent")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(app_name=f"faena {args.job}")
    kwargs = {"snapshot": args.snapshot} if args.snapshot else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job or report from the command line and print its rows.

    python -m mercadia <name> <raw_dir> [--rows N] [--skip PHASE ...]

``name`` is any function of ``mercadia.plans.jobs`` taking (spark, raw_dir),
for example ``run_full_etl`` or ``mv_sales_by_month``.  ``--skip`` leaves out
phases of ``run_full_etl``.  The session takes
its master and settings from ``spark-submit`` or the environment.
"""

import argparse
import inspect

from mercadia.plans import jobs
from mercadia.session import create_session


def _runnable() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        if getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m mercadia", description="Run a warehouse job or report.")
    parser.add_argument("name", choices=_runnable())
    parser.add_argument("raw_dir")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--skip", nargs="*", default=[], choices=["staging", "transformation", "dwh_load"],
                        help="phases of run_full_etl to leave out")
    args = parser.parse_args()
    if args.skip and args.name != "run_full_etl":
        parser.error("--skip is for run_full_etl")
    spark = create_session()
    phases = {f"run_{phase}": False for phase in args.skip}
    getattr(jobs, args.name)(spark, args.raw_dir, **phases).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

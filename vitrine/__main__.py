"""Run one job from the command line.

    python -m vitrine rfv_segments /data/shop/raw --show 20
    python -m vitrine layer_refresh /data/shop/raw --output /lake/reports/monthly
    python -m vitrine daily_sales /lake start=2026-01-01 end=2026-03-31

With ``--output`` the result is written as Parquet to that folder (which must
not exist yet); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json

from vitrine import jobs
from vitrine.session import build_session


def available_jobs() -> dict:
    """Public functions of ``vitrine.jobs`` taking ``(spark, raw_root)``."""
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_root"]}


def option(text: str) -> tuple[str, object]:
    """``name=value`` as a pair; numbers, true, false and null are read as such."""
    name, equals, value = text.partition("=")
    if not (name.isidentifier() and equals):
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("raw_root", help="folder holding the raw tables as <table>.parquet, or a published lake")
    parser.add_argument("options", nargs="*", type=option, help="options of the query as name=value")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = catalogue[args.job](spark, args.raw_root, **dict(args.options))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

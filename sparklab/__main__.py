"""Run one job from the command line and write its result as Parquet.

    python -m sparklab JOB DATA_DIR --out PATH [--master local[8]]
    python -m sparklab --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from .session import build_session

_MODULES = ["sparklab.plans", "sparklab.streaming"]


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, data_dir, ...)`` function in the job modules."""
    found: dict[str, Callable] = {}
    for pkg_name in _MODULES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg_name}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main() -> None:
    ap = argparse.ArgumentParser(prog="python -m sparklab")
    ap.add_argument("job", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

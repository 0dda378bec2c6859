"""Command line: ``python -m furrow <job> <raw_dir> [--limit N]``.

Runs one job over a folder of raw exports and prints its result.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from furrow.session import build_session

JOB_MODULES = ["layers", "reports", "quality", "storage", "history", "estimates", "models", "insights", "suggestions"]


def available_jobs() -> dict[str, object]:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"furrow.jobs.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fn_name.startswith("_") and params[:2] == ["spark", "raw_dir"]:
                # A stored variant shares its name with the lazy job: qualify it.
                jobs[fn_name if fn_name not in jobs else f"{name}.{fn_name}"] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--limit", type=int, default=50)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    jobs[args.job](spark, args.raw_dir).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()

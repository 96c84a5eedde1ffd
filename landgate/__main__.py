"""Run one landgate job over a folder of landing-zone tables and show its result.

    python -m landgate <job> <tables_dir> [--rows N]
    python -m landgate --list
"""

from __future__ import annotations

import argparse
import inspect

from landgate.plans import flows, history, landing, merges, messages, reloads, runs

MODULES = (landing, history, runs, messages, flows, merges, reloads)


def jobs() -> dict:
    """Every job of the plan modules that takes (spark, tables_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    """Run the named job and show its first rows, or list the jobs."""
    parser = argparse.ArgumentParser(prog="python -m landgate")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    from landgate.session import build_session

    spark = build_session()
    available[args.job](spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

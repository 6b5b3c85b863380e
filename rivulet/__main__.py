"""Run one job over a folder of landed tables and write its result.

    python -m rivulet <job> <tables_dir> <output_path> [--master local[8]]
    python -m rivulet --list
"""

from __future__ import annotations

import argparse
import sys

from rivulet.plans import feed, generated, keyed, streams, visitors

_MODULES = (feed, visitors, keyed, generated, streams)


def jobs() -> dict:
    """Every job function of ``rivulet.plans``, by name."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__code__.co_argcount == 2):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (replaced)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in registry:
        parser.print_usage(sys.stderr)
        return 2
    from rivulet.session import build_session
    spark = build_session(args.master, f"rivulet-{args.job}")
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run a named job from the command line and store its result.

    python -m forumkit JOB DATA_DIR OUT [--format parquet|text|csv] [--mode errorifexists]
    python -m forumkit import-dumps OUT_DIR [--users FILES] [--comments FILES] [--posts FILES]
                                    [--readings FILES] [--words FILES] [--keyed NAME=FILE ...]

``DATA_DIR`` holds the export tables; ``OUT`` receives the job's result.  Text output writes one
tab-separated line per row.  Jobs that also keep their own artefacts (stored tables, reports,
checkpoints) place them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from forumkit.plans import comments, discussions, hot_words, joins, posts, readings, streams, timeline, users
from forumkit.plans.text_files import write_text_tables
from forumkit.session import build_session
from forumkit.sinks.text import write_delimited_text
from forumkit.sources.xml_tables import write_export_tables

JOB_MODULES = (comments, discussions, hot_words, joins, posts, readings, streams, timeline, users)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and not name.isupper()
                    and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)):
                found[name] = fn
    return found


def _is_job(fn) -> bool:
    params = inspect.signature(fn).parameters.values()
    required = [p.name for p in params if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name; 'list' prints the names")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text", "csv"])
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--state", help="folder where a streaming job keeps its progress, to go on from there")
    parser.add_argument("--max-files", type=int, help="files that a streaming job reads per batch")
    parser.add_argument("--users", nargs="*", help="users dump files, for import-dumps")
    parser.add_argument("--comments", nargs="*", help="comments dump files, for import-dumps")
    parser.add_argument("--posts", nargs="*", help="posts dump files, for import-dumps")
    parser.add_argument("--readings", nargs="*", help="readings CSV files, for import-dumps")
    parser.add_argument("--words", nargs="*", help="word lists, one word per line, for import-dumps")
    parser.add_argument("--keyed", nargs="*", default=[], metavar="NAME=FILE",
                        help="key-value text files named users and comments, for import-dumps")
    args = parser.parse_args(argv)
    if args.job == "import-dumps":
        if not args.data_dir:
            parser.error("give the folder to write the export tables to")
        spark = build_session(app_name="forumkit-import", master=args.master)
        write_export_tables(spark, args.data_dir, args.users, args.comments, args.posts, args.mode)
        write_text_tables(spark, args.data_dir, args.readings, args.words,
                          dict(item.split("=", 1) for item in args.keyed), args.mode)
        return 0
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and an output path")
    spark = build_session(app_name=f"forumkit-{args.job}", master=args.master)
    options = {"state": args.state, "max_files": args.max_files}
    result = registry[args.job](spark, args.data_dir, **{k: v for k, v in options.items() if v})
    if args.format == "text":
        write_delimited_text(result, args.out, mode=args.mode)
    elif args.format == "csv":
        result.write.mode(args.mode).option("header", "true").csv(args.out)
    else:
        result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

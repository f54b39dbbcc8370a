"""Run one named job over a folder of input tables.

    python -m mention_analytics list
    python -m mention_analytics run brand_sentiment_summary --tables /data/tables \\
        --out /lake/reports/brand_sentiment_summary [--format parquet|json|csv] [--master local[8]]

The job's result is written with Spark (never collected); ``--show N``
prints the first rows instead.  ``--set name=value`` passes a job's own
arguments, dates in ISO form:

    python -m mention_analytics run basic_metrics --tables /data/tables --set run_date=2025-07-15 --show 1
    python -m mention_analytics run build_layers --tables /data/tables --set root=/lake --show 12

Streaming jobs read arriving files, keep their tables under ``--root`` and go on where they stopped:

    python -m mention_analytics stream stage_posts --source /landing/raw_posts --root /lake/staging \\
        --checkpoint /lake/checkpoints/staging --trigger "5 minutes"

Without ``--trigger`` they process what has arrived and stop.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .config import build_session
from .plans import queries
from .streaming import execution_log, ingest, live, marts, staging

# Each takes (spark, source, root, checkpoint, trigger) and returns one or more running queries.
STREAMS = {
    "ingest_messages": lambda spark, source, root, *how: ingest.run_ingest(spark, source, f"{root}/raw", f"{root}/quarantine", *how),
    "stage_posts": staging.run_staging,
    "daily_brand_sentiment": marts.run_daily,
    "hourly_sentiment_trends": marts.run_hourly,
    "execution_log": lambda spark, source, root, *how: execution_log.run_execution_log(spark, source, f"{root}/execution_log", *how),
    "live_brand_sentiment": live.run_live,
}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def job_argument(text: str) -> tuple[str, object]:
    """``name=value`` with an ISO date or time read as such."""
    name, _, value = text.partition("=")
    for read in (dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return name, read(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mention_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--set", action="append", default=[], type=job_argument, metavar="NAME=VALUE",
                     help="argument of the job, e.g. as_of=2025-08-31; may be repeated")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder in which input files arrive")
    stream.add_argument("--root", required=True, help="folder of the job's tables")
    stream.add_argument("--checkpoint", required=True, help="folder of the job's progress")
    stream.add_argument("--trigger", default=None, help='interval such as "5 minutes"')
    stream.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join([*job_names(), *(f"stream {name}" for name in sorted(STREAMS))]))
        return 0
    if args.command == "stream":
        started = STREAMS[args.job](build_session(args.master), args.source, args.root, args.checkpoint, args.trigger)
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()
        return 0
    spark = build_session(args.master)
    df = getattr(queries, args.job)(spark, args.tables, **dict(args.set))
    if args.show:
        df.show(args.show, truncate=False)
    elif args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        parser.error("give --out or --show")
    return 0


if __name__ == "__main__":
    sys.exit(main())

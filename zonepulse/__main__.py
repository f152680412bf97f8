"""Command line: run one named job over stored tables, or a counting job live.

    python -m zonepulse list
    python -m zonepulse run <job> <tables folder> [--out <parquet folder>] [--show N]
                            [--chunk-minutes M]
    python -m zonepulse live <job> <text folder or topic servers> <run folder> [--once]

``--chunk-minutes`` lets a streaming job's table arrive in chunks of that length,
with one run of the job for each, instead of in one backfill. ``live``
runs until it is stopped, and resumes from its run folder.
"""

from __future__ import annotations

import argparse
import sys

from zonepulse.plans import streams
from zonepulse.plans.catalog import JOBS
from zonepulse.session import build_session
from zonepulse.settings import DEFAULT_TOPIC
from zonepulse.streaming.live import LIVE_JOBS, run_live

STREAM_JOBS = {
    "lines_to_console": streams.lines_to_console,
    "lines_to_store": streams.lines_to_store,
    "messages_to_store": streams.messages_to_store,
    "messages_to_console": streams.messages_to_console,
    "read_topic": streams.read_topic,
    "read_lines": streams.read_lines,
    "running_demand_stream": streams.running_demand_stream,
    "distinct_record_demand_stream": streams.distinct_record_demand_stream,
    "windowed_demand_stream": streams.windowed_demand_stream,
    "late_rows_stream": streams.late_rows_stream,
    "window_corrections": streams.window_corrections,
    "lines_to_topic": streams.lines_to_topic,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zonepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None)
    run.add_argument("--chunk-minutes", type=int, default=None,
                     help="streaming jobs: replay in arrival chunks of this many minutes")
    live = sub.add_parser("live", help="run a counting job on a live source until stopped")
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument("source", help="folder of text files, or the topic's servers")
    live.add_argument("run_folder", help="checkpoint, report and table; reuse it to resume")
    live.add_argument("--topics", default=DEFAULT_TOPIC, help="comma-separated topics")
    live.add_argument("--starting-offsets", default="latest",
                      help="latest, earliest or a JSON offset map; for the first start only")
    live.add_argument("--lateness-seconds", type=int, default=0,
                      help="wait this long for late records before printing a batch")
    live.add_argument("--once", action="store_true", help="take what is there and stop")
    live.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "live":
        run_live(build_session(args.master), args.job, args.source, args.run_folder, args.topics,
                 args.starting_offsets, args.lateness_seconds * 1000, args.once)
        return 0
    jobs = {name: fn for name, (fn, _sql) in JOBS.items()}
    jobs.update(STREAM_JOBS)
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    if args.chunk_minutes and args.job in STREAM_JOBS:
        result = STREAM_JOBS[args.job](spark, args.tables,
                                       chunk_micros=args.chunk_minutes * 60_000_000)
    else:
        result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

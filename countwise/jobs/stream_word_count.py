"""The streaming word count: per-batch counts and sliding-window counts.

    python -m countwise.jobs.stream_word_count (--socket HOST:PORT | --folder DIR [--glob PATTERN])
        --output DIR --checkpoint DIR [--every "5 seconds"] [--windows] [--arrival-batches] [--once]

Lines arrive from a socket (trials) or as Parquet files landing in a folder
(at scale).  Every micro-batch, its word counts are printed (batch id and the
first ten pairs) and written to ``OUTPUT/batches/_batch=<id>``; counts reset every
batch.  With ``--windows``, 30-second windows every 10 seconds of arrival time
are also counted, bounded by a watermark, and each window is appended to
``OUTPUT/windows`` once it can no longer change.  With ``--arrival-batches``,
counts per 5-second interval of arrival time (the replayable form of the
per-batch counts) are appended to ``OUTPUT/arrival_batches`` the same way.  Both queries checkpoint
under CHECKPOINT, so a restart continues without losing or repeating a batch.
The job blocks until stopped; with ``--once`` it processes the files that
have landed (one micro-batch per file) and exits, for backfills.
"""

from __future__ import annotations

import argparse
import sys

from countwise.jobs.common import job_session
from countwise.sources.streams import read_line_files, read_socket_lines
from countwise.streaming import runner
from countwise.streaming.word_counts import batch_word_counts, window_word_counts

USAGE = (
    "usage: stream_word_count (--socket HOST:PORT | --folder DIR [--glob PATTERN]) "
    "--output DIR --checkpoint DIR [--every INTERVAL] [--windows] [--arrival-batches] [--once]"
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stream_word_count", usage=USAGE)
    parser.add_argument("--socket")
    parser.add_argument("--folder")
    parser.add_argument("--glob")
    parser.add_argument("--output")
    parser.add_argument("--checkpoint")
    parser.add_argument("--every", default="5 seconds")
    parser.add_argument("--windows", action="store_true")
    parser.add_argument("--arrival-batches", action="store_true")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if bool(args.socket) == bool(args.folder) or not args.output or not args.checkpoint or (args.once and args.socket):
        print(USAGE, file=sys.stderr)
        return 2
    spark = job_session("stream_word_count")
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        stream = read_socket_lines(spark, host, int(port))
    else:
        stream = read_line_files(spark, args.folder, args.glob, max_files_per_trigger=1 if args.once else None)

    per_batch = runner.start_micro_batch_word_counts(
        stream, f"{args.output}/batches", f"{args.checkpoint}/batches", args.every, 10, available_now=args.once
    )
    extra = []
    if args.windows:
        extra.append(
            runner.start_append(
                window_word_counts(stream), f"{args.output}/windows", f"{args.checkpoint}/windows", args.every,
                available_now=args.once,
            )
        )
    if args.arrival_batches:
        extra.append(
            runner.start_append(
                batch_word_counts(stream), f"{args.output}/arrival_batches", f"{args.checkpoint}/arrival_batches",
                args.every, available_now=args.once,
            )
        )
    per_batch.awaitTermination()
    for query in extra:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

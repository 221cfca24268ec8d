"""Keep a merged count table current as count files land.

    python -m countwise.jobs.merge_stream FOLDER TABLE CHECKPOINT [--every "1 minute"] [--glob "*.csv"]

Every trigger takes the files that landed in FOLDER since the last one,
upserts their valid records into the totals table at TABLE (one commit per
micro-batch) and sets malformed lines aside with file name and line number.
A restart continues from CHECKPOINT without applying any file twice.  The
job blocks until stopped.
"""

from __future__ import annotations

import argparse
import sys

from countwise.jobs.common import job_session
from countwise.streaming.merge import start_count_merge

USAGE = 'usage: merge_stream FOLDER TABLE CHECKPOINT [--every "1 minute"] [--glob PATTERN]'


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="merge_stream", usage=USAGE)
    parser.add_argument("paths", nargs="*")
    parser.add_argument("--every", default="1 minute")
    parser.add_argument("--glob")
    args = parser.parse_args(argv)
    if len(args.paths) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    folder, table, checkpoint = args.paths
    query = start_count_merge(job_session("merge_stream"), folder, table, checkpoint, args.every, args.glob)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

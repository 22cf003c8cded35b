"""Run the main jobs from the command line.

    python -m revlife score  --tables DIR --out DIR [--snapshot SECONDS]
    python -m revlife ingest --dumps PATH [PATH ...] --out DIR
    python -m revlife flat   --dumps PATH [PATH ...] --out DIR
    python -m revlife report --tables DIR --job NAME --out DIR

Outputs are Parquet; an existing output folder is refused.
"""

from __future__ import annotations

import argparse
import sys

from revlife.plans import jobs, warehouse
from revlife.schemas import DEFAULT_SNAPSHOT_S
from revlife.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revlife", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    score = sub.add_parser("score", help="contributor scores from a folder of tables")
    score.add_argument("--tables", required=True)
    score.add_argument("--out", required=True)
    score.add_argument("--snapshot", type=int, default=DEFAULT_SNAPSHOT_S)
    for name, text in [("ingest", "dumps to nested page Parquet"), ("flat", "dumps to flat revision Parquet")]:
        p = sub.add_parser(name, help=text)
        p.add_argument("--dumps", nargs="+", required=True)
        p.add_argument("--out", required=True)
    report = sub.add_parser("report", help="any report job over a folder of tables")
    report.add_argument("--tables", required=True)
    report.add_argument("--job", required=True)
    report.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"revlife-{args.command}")
    if args.command == "score":
        rows = warehouse.score_contributors(spark, args.tables, args.snapshot)
        rows.write.mode("error").parquet(args.out)
    elif args.command == "ingest":
        counts = jobs.ingest_dump(spark, args.dumps, args.out)
        for row in counts.orderBy("source_file").collect():
            print(f"{row.source_file}\t{row.n}\t{row.n_incomplete}")
    elif args.command == "flat":
        jobs.ingest_dump_revisions(spark, args.dumps, args.out)
    else:
        job = getattr(warehouse, args.job, None)
        if job is None or args.job.startswith("_") or not callable(job):
            print(f"unknown job {args.job!r}", file=sys.stderr)
            return 2
        job(spark, args.tables).write.mode("error").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a data folder and write or show its result.

    python -m spendscore full_refresh_run /data/extracts --checkpoint-dir /shared/ckpt
    python -m spendscore top_k_efficiency /data/extracts --show 10
    python -m spendscore league_table_by_spend /data/extracts --out /reports/league --format csv
    python -m spendscore --list
"""

from __future__ import annotations

import argparse
import sys

from spendscore.jobs import JOBS
from spendscore.session import STORAGE_CONF, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m spendscore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from spark-submit)")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    parser.add_argument("--storage-dir", default=None, help="root of the stored layer tables")
    parser.add_argument("--out", default=None, help="write the result here (replacing it)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    if args.list:
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.data_dir or args.job not in JOBS:
        parser.error("give a job name from --list and a data folder")

    extra = {}
    if args.checkpoint_dir:
        extra["spark.checkpoint.dir"] = args.checkpoint_dir
    if args.storage_dir:
        extra[STORAGE_CONF] = args.storage_dir
    spark = build_session(app_name=f"spendscore-{args.job}", master=args.master, extra=extra)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

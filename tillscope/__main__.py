"""Command line: run the full pipeline or one job.

    python -m tillscope run-all RAW_DIR OUT_DIR
    python -m tillscope job NAME RAW_DIR [--home DIR] [--out PATH] [--show N]

``RAW_DIR`` holds one Parquet file per raw table. ``--home`` is the folder whose
clean tables, reports and streams the job reads, replaces or resumes. ``job``
writes the job's result as Parquet to ``--out`` when given, else shows its first rows.
"""

from __future__ import annotations

import argparse

from tillscope import jobs
from tillscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillscope")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-all", help="clean layer, every report and the advice document")
    run.add_argument("raw_dir")
    run.add_argument("out_dir")
    job = sub.add_parser("job", help="one job by name")
    job.add_argument("name")
    job.add_argument("raw_dir")
    job.add_argument("--home")
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run-all":
        jobs.run_all_reports(spark, args.raw_dir, args.out_dir).show()
        return
    home = {"home": args.home} if args.home else {}
    result = getattr(jobs, args.name)(spark, args.raw_dir, **home)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run the daily refresh or write one report.

    spark-submit --py-files linesman.zip linesman/__main__.py refresh \\
        --source /data/football --root /shared/football --run-id 2025-01-15
    python -m linesman refresh --workbooks /data/excel --root /shared/football --run-id 2025-01-15
    python -m linesman report player_profile --source /data/football --out /shared/profile

A scheduler submits ``refresh`` once per delivery; rerunning it with the same
run id converges to the result of one uninterrupted run.
"""

from __future__ import annotations

import argparse
import sys

from linesman.plans import cleaning, football, refresh, reports
from linesman.plans.workbook_refresh import refresh_from_workbooks
from linesman.session import build_session
from linesman.sources.tables import QUALITY_ERRORS, read_football, read_table

REPORTS = {
    "player_profile": reports.player_profile,
    "quality_issues": cleaning.quality_issues,
    "stage_counts": cleaning.stage_counts,
    "orphan_audit": refresh.orphan_audit,
    "data_quality_scorecard": cleaning.data_quality_scorecard,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linesman")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="clean, log issues, load targets, audit, publish")
    given = run.add_mutually_exclusive_group(required=True)
    given.add_argument("--source", help="folder of <table>.parquet inputs")
    given.add_argument("--workbooks", help="folder of .xlsx workbooks")
    run.add_argument("--root", required=True, help="shared folder for targets and the log")
    run.add_argument("--run-id", required=True)
    run.add_argument("--as-of", default=None, help="run clock; default: now")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--source", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        layout = refresh.RefreshLayout(args.root)
        if args.workbooks:
            done = refresh_from_workbooks(spark, args.workbooks, layout, args.run_id, args.as_of)
            report = done.report
            for r in done.rejected.toLocalIterator():
                print(f"{r['SourceFile']}: rejected, {r['reason']}")
        else:
            inputs = read_football(spark, args.source)
            report = refresh.run_refresh(spark, football.stage(inputs, args.as_of), layout, args.run_id,
                                         read_table(spark, args.source, QUALITY_ERRORS), view_clock=args.as_of)
        rows = report.summary.collect()
        for r in rows:
            print(f"{r['table_name']}: expected {r['expected']}, actual {r['actual']}, "
                  f"orphans {r['orphans']}{'' if r['success'] else ' FAILED ' + str(r['error'])}")
        status = rows[0]["run_status"] if rows else "PARTIAL SUCCESS"
        for what, error in (("issue log", report.log_error), ("player view", report.view_error)):
            if error:
                status = "PARTIAL SUCCESS"
                print(f"{what}: FAILED {error}")
        print(status)
        return 0 if status == "SUCCESS" else 1
    REPORTS[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry: ``python -m txpulse <job> ...``.

Tables are Parquet, or CSV where the path ends in ``.csv``.  Jobs:

* ``risk``: profile, clean, train, save, reload, score a batch, write alerts;
* ``score``: risk alerts for a batch, from a saved model;
* ``retrain``: a new model from the refreshed history, used if it is better;
* ``monitor``: trailing metrics, baselines, anomalies and dashboards of a log;
* ``feed``: run the live-feed streaming job over a landing folder;
* ``close-day``: bring history, baselines, dashboard and anomalies up to date with a finished live day.
"""

from __future__ import annotations

import argparse
import sys


def _history_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--history-url", help="JDBC URL of the relational history of the metrics")
    parser.add_argument("--history-table", default="transaction_metrics")
    parser.add_argument("--history-driver", help="class name of the JDBC driver")


def _history(args: argparse.Namespace):
    """Connection of the relational history, or None if no URL was given."""
    if not args.history_url:
        return None
    from txpulse.sources.jdbc import Warm
    return Warm(args.history_url, args.history_table, {"driver": args.history_driver} if args.history_driver else {})


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="txpulse")
    sub = parser.add_subparsers(dest="job", required=True)
    r = sub.add_parser("risk", help="the end-to-end risk run")
    r.add_argument("--trx-log", required=True)
    r.add_argument("--score-batch", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--as-of")
    s = sub.add_parser("score", help="risk alerts for a batch from a saved model")
    s.add_argument("--model", required=True, help="folder of a saved failure model")
    s.add_argument("--score-batch", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--as-of")
    t = sub.add_parser("retrain", help="train on the refreshed history; the new model is used if it is better")
    t.add_argument("--data", required=True, help="folder with trx_log, trx_feed and score_batch as .parquet")
    t.add_argument("--models", required=True, help="folder of models, which ``score --model`` takes")
    m = sub.add_parser("monitor", help="the channel monitor")
    m.add_argument("--trx-log", required=True)
    m.add_argument("--out", required=True)
    m.add_argument("--time-mode", choices=["packed", "hour"], default="packed")
    _history_options(m)
    f = sub.add_parser("feed", help="the live-feed streaming job")
    f.add_argument("--landing", required=True, help="folder or glob of arriving files: CSV if it ends in .csv, else Parquet")
    f.add_argument("--trx-log", required=True, help="history for baselines")
    f.add_argument("--model", help="saved failure model folder (enables risk alerts)")
    f.add_argument("--out", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--files-per-trigger", type=int, default=500)
    f.add_argument("--continuous", action="store_true", help="keep running instead of processing what has arrived")
    f.add_argument("--drain", action="store_true", help="close the feed after processing")
    _history_options(f)
    c = sub.add_parser("close-day", help="bring the stored tables up to date with the finished live day")
    c.add_argument("--data", required=True, help="folder with trx_log.parquet and trx_feed.parquet")
    c.add_argument("--out", required=True, help="folder of the stored tables, the same every night")
    args = parser.parse_args(argv)

    from txpulse.session import build_session
    spark = build_session(f"txpulse-{args.job}")
    if args.job == "risk":
        from txpulse.plans.pipeline import run_risk
        alerts = run_risk(spark, args.trx_log, args.score_batch, args.out, args.as_of)
        print(f"alerts: {alerts.count()}")
    elif args.job == "score":
        from txpulse.plans.risk import score_file
        print(f"alerts: {score_file(spark, args.model, args.score_batch, args.out, args.as_of).count()}")
    elif args.job == "retrain":
        from txpulse.plans.retraining import retrain_failure_model
        for row in retrain_failure_model(spark, args.data, args.models).collect():
            print(f"{row['model']}: AUC {row['auc']}{', in use' if row['chosen'] else ''}")
    elif args.job == "monitor":
        from txpulse.plans.pipeline import run_monitor
        run_monitor(spark, args.trx_log, args.out, args.time_mode, _history(args))
    elif args.job == "feed":
        from txpulse.plans.pipeline import live_job
        job = live_job(spark, args.trx_log, args.out, args.model, _history(args))
        query = job.run(args.landing, args.checkpoint, args.files_per_trigger, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        if args.drain:
            job.drain()
    elif args.job == "close-day":
        from txpulse.plans.nightly import close_live_day
        for row in close_live_day(spark, args.data, args.out).collect():
            print(f"{row['output']}: {row['rows']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

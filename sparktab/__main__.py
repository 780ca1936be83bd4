"""Command line for the batch stages and the serving stream: ``python -m sparktab <stage> ...``.

The flags follow the usual stage scripts of this pipeline (``--train-in``, ``--in``,
``--export``, ...), so existing stage definitions can call these instead. The session comes
from ``SparkSession.builder`` (``spark-submit`` supplies the master and settings).
"""

from __future__ import annotations

import argparse
import os
from dataclasses import replace

from pyspark.sql import SparkSession

from sparktab.spec import PASSENGERS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m sparktab")
    sub = p.add_subparsers(dest="stage", required=True)

    pre = sub.add_parser("preprocess", help="featurize raw training and scoring files")
    pre.add_argument("--train-in", required=True)
    pre.add_argument("--test-in", required=True)
    pre.add_argument("--train-out", required=True)
    pre.add_argument("--test-out", required=True)
    pre.add_argument("--label-col", default="Survived")
    pre.add_argument("--test-labelled", action="store_true",
                     help="keep the label of the scoring files, to test on them")

    tr = sub.add_parser("train", help="fit, compare, export and register candidates")
    tr.add_argument("--in", dest="in_path", required=True)
    tr.add_argument("--export", required=True)
    tr.add_argument("--metrics", required=True)
    tr.add_argument("--model-name", required=True)
    tr.add_argument("--runs", help="run log table (default: next to the export)")
    tr.add_argument("--registry", help="versions table; omit to skip registration")
    tr.add_argument("--raw", action="store_true", help="input is raw passengers, not processed")

    tr.add_argument("--partitions", type=int,
                    help="partitions for the fits (default: by the number of rows)")

    ev = sub.add_parser("evaluate", help="score with the exported model and record metrics")
    ev.add_argument("--in", dest="in_path", required=True)
    ev.add_argument("--model-dir", required=True)
    ev.add_argument("--out", required=True)
    ev.add_argument("--predictions", required=True)
    ev.add_argument("--runs", help="run log table to append the evaluation run to")
    ev.add_argument("--raw", action="store_true", help="input is raw passengers, not processed")
    for stage in (tr, ev):
        stage.add_argument("--label-col", default="Survived")

    se = sub.add_parser("serve", help="answer all new scoring requests of a stream")
    se.add_argument("--in", dest="in_path", required=True, help="request table, read as a stream")
    se.add_argument("--registry", required=True)
    se.add_argument("--model-name", required=True)
    se.add_argument("--model-stage", default="Production")
    se.add_argument("--out", required=True)
    se.add_argument("--quarantine", required=True)
    se.add_argument("--checkpoint", required=True)

    co = sub.add_parser("compact", help="store each run of a run log once; prints what may be removed")
    co.add_argument("--runs", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sparktab-{args.stage}") \
        .config("spark.sql.session.timeZone", "UTC").getOrCreate()
    from sparktab.plans import preprocess, training
    from sparktab.sources import runlog
    from sparktab.streaming import serve

    spec = replace(PASSENGERS, label_col=getattr(args, "label_col", PASSENGERS.label_col))

    if args.stage == "preprocess":
        preprocess.prepare(spark, args.train_in, args.test_in, args.train_out, args.test_out,
                           args.label_col, keep_score_label=args.test_labelled)
    elif args.stage == "train":
        runs = args.runs or os.path.join(os.path.dirname(args.export.rstrip("/")), "runs")
        board = training.train_sweep_job(spark, args.in_path, args.export, args.metrics,
                                         args.model_name, runs, registry_path=args.registry,
                                         spec=spec, processed=not args.raw,
                                         partitions=args.partitions)
        board.show(truncate=False)
    elif args.stage == "serve":
        serve.serve_job(spark, args.in_path, args.registry, args.model_name, args.model_stage,
                        args.out, args.quarantine, args.checkpoint)
    elif args.stage == "compact":
        print(*runlog.compact_log(spark, args.runs, runlog.RUNS_SCHEMA, runlog.RUN_KEY), sep="\n")
    else:
        record = training.evaluate_job(spark, args.in_path, args.model_dir, args.out,
                                       args.predictions, args.runs, spec=spec,
                                       processed=not args.raw)
        record.show(truncate=False)


if __name__ == "__main__":
    main()

"""Command-line entry points: training, the feed ingest, merging tables into its store, and scoring.

    python -m loanscore train  --tables DIR [--format csv] [--output DIR] [--threshold 0.4] [--split-seed 1234] ...
    python -m loanscore ingest --source DIR --store DIR --checkpoint DIR [--format text] [--files-per-trigger N] [--continuous]
    python -m loanscore import --tables DIR --store DIR [--format csv]
    python -m loanscore fit    --tables DIR --models DIR [--format csv]
    python -m loanscore score  --store DIR --models DIR --output DIR
"""

from __future__ import annotations

import argparse
import logging

from loanscore.session import build_session

LOAN_TABLES = ("application", "prev_application", "installment")


def _train(args) -> None:
    from loanscore.plans.training import TrainingConfig, training_job
    from loanscore.sources.tables import load_tables

    spark = build_session("loanscore-train", master=args.master)
    config = TrainingConfig(
        threshold=args.threshold,
        split_seed=args.split_seed,
        train_share=args.train_share,
        num_features=args.num_features,
        model_seed=args.model_seed,
        rf={"numTrees": args.rf_trees, "maxDepth": args.rf_depth, "featureSubsetStrategy": "onethird", "minInstancesPerNode": 30, "cacheNodeIds": True},
        lr={"maxIter": args.lr_iter, "regParam": args.lr_reg},
        gbt={"maxIter": args.gbt_iter, "maxDepth": args.gbt_depth},
    )
    app, prev, inst, weights = load_tables(spark, args.tables, *LOAN_TABLES, "blend_weights", file_format=args.format)
    metrics = training_job(app, prev, inst, weights, config, selection_path=args.selection)
    if args.output:
        metrics.write.mode("overwrite").parquet(args.output)
    metrics.show(truncate=False)


def _ingest(args) -> None:
    from loanscore.sources.store import KeyedStore
    from loanscore.streaming.ingest import run_stream_ingest

    spark = build_session("loanscore-ingest", master=args.master)
    query = run_stream_ingest(
        spark, args.source, KeyedStore(spark, args.store), args.checkpoint,
        files_per_trigger=args.files_per_trigger, path_glob=args.glob,
        available_now=not args.continuous, processing_time=args.interval, file_format=args.format,
    )
    if args.continuous:
        query.awaitTermination()


def _import(args) -> None:
    from loanscore.sources.store import KeyedStore
    from loanscore.sources.tables import load_tables

    spark = build_session("loanscore-import", master=args.master)
    tables = load_tables(spark, args.tables, *LOAN_TABLES, file_format=args.format)
    KeyedStore(spark, args.store).import_tables(dict(zip(LOAN_TABLES, tables)))


def _fit(args) -> None:
    from loanscore.plans.scoring import fit_scorer
    from loanscore.sources.tables import load_tables

    spark = build_session("loanscore-fit", master=args.master)
    scorer, aucs = fit_scorer(*load_tables(spark, args.tables, *LOAN_TABLES, file_format=args.format))
    scorer.save(spark, args.models)
    aucs.show(truncate=False)


def _score(args) -> None:
    from loanscore.plans.scoring import score_store
    from loanscore.sources.store import KeyedStore

    spark = build_session("loanscore-score", master=args.master)
    score_store(KeyedStore(spark, args.store), args.models, args.output)


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO)
    parser = argparse.ArgumentParser(prog="loanscore")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="daily training run: 3 model AUCs and 4 blend AUCs")
    t.add_argument("--tables", required=True)
    t.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    t.add_argument("--output")
    t.add_argument("--selection", help="where to save the kept application columns for scoring")
    t.add_argument("--threshold", type=float, default=0.4)
    t.add_argument("--split-seed", type=int, default=1234)
    t.add_argument("--train-share", type=float, default=0.7)
    t.add_argument("--num-features", type=int, default=1024)
    t.add_argument("--model-seed", type=int, default=42)
    t.add_argument("--rf-trees", type=int, default=20)
    t.add_argument("--rf-depth", type=int, default=15)
    t.add_argument("--lr-iter", type=int, default=5)
    t.add_argument("--lr-reg", type=float, default=0.03)
    t.add_argument("--gbt-iter", type=int, default=10)
    t.add_argument("--gbt-depth", type=int, default=5)
    t.set_defaults(run=_train)

    i = sub.add_parser("ingest", help="stream the NDJSON feed into the keyed store")
    i.add_argument("--source", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--files-per-trigger", type=int, default=100)
    i.add_argument("--glob")
    i.add_argument("--continuous", action="store_true")
    i.add_argument("--interval", default="60 seconds")
    i.add_argument("--format", choices=["parquet", "text"], default="parquet", help="numbered lines in Parquet, or NDJSON text")
    i.set_defaults(run=_ingest)

    m = sub.add_parser("import", help="merge full extracts of the loan tables into the store")
    m.add_argument("--tables", required=True)
    m.add_argument("--store", required=True)
    m.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    m.set_defaults(run=_import)

    f = sub.add_parser("fit", help="fit and save the models that score applications of the store")
    f.add_argument("--tables", required=True)
    f.add_argument("--models", required=True)
    f.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    f.set_defaults(run=_fit)

    c = sub.add_parser("score", help="score every application in the store with saved models")
    c.add_argument("--store", required=True)
    c.add_argument("--models", required=True)
    c.add_argument("--output", required=True)
    c.set_defaults(run=_score)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()

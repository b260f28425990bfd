"""Command line for the review jobs: ``python -m reviewprep <command> ...`` (or the same
module through spark-submit). Every path may be any Hadoop URI."""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from reviewprep.operators.embed import SentenceModelEncoder
from reviewprep.plans import jobs
from reviewprep.schemas import ENCODED_COLUMNS, PART_SIZE
from reviewprep.session import build_session
from reviewprep.sinks.files import read_merged_json
from reviewprep.sinks.serving import compact
from reviewprep.sources.files import read_items, read_split_parts
from reviewprep.sources.lines import read_dump_lines
from reviewprep.streaming.incremental import run_incremental


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewprep", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    m = sub.add_parser("merge", help="join review part files to product metadata, write merged parts")
    m.add_argument("--split", action="store_true", help="--reviews is the parts folder that split-dump wrote")
    m.add_argument("--reviews", required=True, help="folder of reviews_part_NNNNNN.jsonl.gz files")
    m.add_argument("--items", required=True, help="product metadata JSON Lines")
    m.add_argument("--out", required=True)

    t = sub.add_parser("transform", help="encode merged parts and write the four cleaned datasets")
    t.add_argument("--merged", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--part", type=int, help="only this part number (default: every part)")

    lo = sub.add_parser("load", help="load the three serving tables from the cleaned full dataset")
    lo.add_argument("--cleaned", required=True)
    lo.add_argument("--out", required=True)
    lo.add_argument("--part", type=int, help="only this part number (default: every part)")
    lo.add_argument("--reset", action="store_true", help="replace the tables instead of appending")
    lo.add_argument("--model-dir", help="folder with model.onnx and tokenizer.json (default: placeholder vectors)")

    s = sub.add_parser("split-dump", help="validate raw dump lines and cut them into numbered parts")
    s.add_argument("--lines", required=True, help="gzip dump files")
    s.add_argument("--out", required=True)
    s.add_argument("--size", type=int, default=PART_SIZE)

    st = sub.add_parser("stream", help="merge, transform and load part files as they arrive")
    st.add_argument("--landing", required=True)
    st.add_argument("--items", required=True, help="folder of product metadata; it may grow while the job runs")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")
    st.add_argument("--every", default="5 minutes", help="trigger interval when running continuously")
    st.add_argument("--model-dir")

    c = sub.add_parser("compact", help="write a serving table without rows shadowed by earlier parts")
    c.add_argument("--table", required=True)
    c.add_argument("--key", required=True, help="comma-separated key columns")
    c.add_argument("--target", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"reviewprep-{args.command}")
    encoder = SentenceModelEncoder(args.model_dir) if getattr(args, "model_dir", None) else None
    if args.command == "merge":
        items = read_items(spark, args.items)
        if args.split:
            report = jobs.merge_job(spark, read_split_parts(spark, args.reviews), items, args.out)
        else:
            report = jobs.merge_part_files(spark, args.reviews, items, args.out)
        report.write.mode("overwrite").json(f"{args.out.rstrip('/')}_files")
    elif args.command == "transform":
        merged = read_merged_json(spark, args.merged)
        if args.part is None:
            jobs.transform_all_parts(spark, merged, args.out)
        else:
            jobs.transform_part(spark, merged, args.part, args.out)
    elif args.command == "load":
        encoded = spark.read.parquet(f"{args.cleaned.rstrip('/')}/full").select(*ENCODED_COLUMNS)
        if args.part is not None:
            encoded = encoded.where(F.col("part_no") == args.part)
        jobs.load_serving_tables(spark, encoded, args.out, reset=args.reset, encoder_factory=encoder)
    elif args.command == "split-dump":
        jobs.split_review_dump(spark, read_dump_lines(spark, args.lines), args.out, args.size)
    elif args.command == "stream":
        query = run_incremental(spark, args.landing, args.items, args.out, args.checkpoint,
                                encoder_factory=encoder, available_now=args.once, processing_time=args.every)
        if not args.once:
            query.awaitTermination()
    elif args.command == "compact":
        compact(spark, args.table, [k.strip() for k in args.key.split(",")], args.target)

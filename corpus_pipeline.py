"""Corpus preprocessing pipeline: quality filtering, deduplication, secret redaction and sequence packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns, including extra ones. Null text is treated as empty, and empty input gives empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.quality_classifier import filter_by_quality_score
from starloom.llm.queries import (
    fit_quality_model,
    build_packed_sequences,
    build_packing_plan,
    read_documents,
)
from starloom.llm.secret_scan import find_secrets, redact
from starloom.sources.folders import Folder, Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels. Keep all of them if there are no labels."""
    return filter_by_quality_score(docs, fit_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Repeated rows are kept once."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Repeated rows are kept once."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for the affected rows. No rows are dropped."""
    return redact(docs, find_secrets(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    previous_scratch = None
    for _, apply_stage in stages:
        scratch = Scratch(spark)
        docs = scratch.stage(apply_stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the corpus. Each result is written under `spark.checkpoint.dir`, and its input then freed."""
    return _apply_stages(spark, STAGES, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Clean the corpus as `run` does, and atomically write its training sequences to a new directory."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} already exists")
    target.publish(build_packed_sequences(_apply_stages(spark, STAGES[:-1], sf_dir)))


def main(argv: Sequence[str] | None = None) -> None:
    """Run `write_sequences`. Spark configuration comes from `spark-submit` or `spark-defaults.conf`."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    write_sequences(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.corpus,
        args.output,
    )


if __name__ == "__main__":
    main()

"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an ing ed st ly wh".split(),
    "de": "sch ung ein keit ver ß ü ge ach tz".split(),
    "ru": "ов ени ст ка про ый ли на то ся".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key kept score class weight length start end spans n_bytes sha256 label lot tags clean tail".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !?",
    "  two  spaces\n\n\nand\tother   gaps ",
    "no\u00a0break\u2003spaces \u0085 and \u3000 more \x1c\x00 controls",
    "emoji 😀 😀😀 漢字かな交じり文 é İstanbul ǅ",
    "it's <|endoftext|> <s> </s> <unk> <0x41> ▁marker▁ ▁ 's 'll",
    " " * 70 + "indented" + " " * 33,
    "y" * 30_000,
    "again and " * 30_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Each odd text, then a repeated row and a row without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "a repeated row"),
        (100, "a repeated row"),
        (None, "a row without an id"),
    ]


def save_corpus(
    spark: SparkSession,
    output_dir: Path,
    rows: Iterable[tuple],
    labels: Iterable[tuple] = (),
) -> str:
    """Write (doc_id, text[, lang]) rows and (doc_id, quality) labels as a corpus and return its path."""
    documents = [
        (doc_id, text, *(lang or [None]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    spark.createDataFrame(documents, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        str(output_dir / "documents.parquet")
    )
    labels_df = spark.createDataFrame(list(labels), "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def fail_first_task_attempts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Patch `mapInArrow` so each task crashes after processing its input and succeeds only on retry."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def crash_on_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    monkeypatch.setattr(df_class, "mapInArrow", failing_map_in_arrow)

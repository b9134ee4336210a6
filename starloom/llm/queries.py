"""Each operator over a saved corpus: a folder with `documents.parquet`, `labels.parquet` and `pages.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    struct,
    substring_index,
    transform,
)

from starloom.llm.documents import held_out
from starloom.llm.exact_dedup import find_exact_duplicates, with_blocking_keys
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.near_dedup import cluster_near_duplicates
from starloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from starloom.llm.piece_coding import encode_pieces
from starloom.llm.ppm import score_ppm, train_ppm
from starloom.llm.quality_classifier import (
    MIN_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from starloom.llm.quality_rules import BASE_THRESHOLDS, apply_thresholds
from starloom.llm.secret_scan import STRONG_DETECTORS, find_secrets
from starloom.llm.segments import resolve_tokenizer_path
from starloom.llm.unigram import score_unigram, train_unigram
from starloom.llm.warc import read_warc, write_warc
from starloom.sources.folders import new_work_dir

_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10
_PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *(name for name in df.columns if name not in names))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the training split of the labels, with the log2 bucket of `n_chars` as metadata."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~held_out(_CLASSIFIER_FOLDS)
    )
    return train_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label"), ["floor(log2(n_chars))"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets `MIN_SCORE`."""
    docs = read_documents(spark, data_dir)
    scores = score_quality(docs, fit_quality_model(docs, data_dir))
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out(_CLASSIFIER_FOLDS).alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as "kind:start:end", with counts and a digest of the strong matches."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = (detector.kind for detector in STRONG_DETECTORS)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        sha2(format_spans(expr("filter(spans, span -> NOT span.weak)")), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule violations. `base_failed` flags `too_short` or `repeated_phrases`."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_THRESHOLDS])
    )
    results = apply_thresholds(read_documents(spark, data_dir)).withColumn(
        "base_failed", base_failed
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return _move_columns_first(results, "doc_id", *count_cols, "base_failed", "kept")


def round_trip_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive, read it back and return each record's metadata."""
    path = new_work_dir(spark)
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_warc(spark, path, with_payloads=False)
    records = records.withColumn(
        "payload_digest", substring_index("payload_digest", ":", -1)
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with checks for SentencePiece parity and round-trip decoding."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "parity", "round_trip", "ids"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language, its calibrated probability and a low-confidence rejection flag."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(_CLASSIFIER_FOLDS)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.withColumn("held_out", is_held_out).selectExpr(
        "doc_id",
        "held_out",
        "best_guess AS lang_pred",
        "confidence AS score",
        "language <> best_guess AS rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and under a word unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(_LANGUAGE_MODEL_FOLDS)
    unigram = train_unigram(docs.filter(~is_held_out))
    baseline = score_unigram(docs, unigram).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = score_ppm(docs, train_ppm(docs.filter(~is_held_out))).drop("doc_id")
    return baseline.join(scores, "key").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        expr("bits / n_symbols AS bits_per_symbol"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy. Full hashes skipped by deduplication are filled in for the report."""
    docs = read_documents(spark, data_dir)
    join_key = struct("doc_id", "n_bytes", "prefix_hash").alias("outline")
    groups = find_exact_duplicates(docs).withColumn("outline", join_key)
    digests = with_blocking_keys(docs).select(
        join_key, sha2("text", 256).alias("sha256")
    )
    unique_docs = (
        groups.filter("sha256 IS NULL").drop("sha256").join(digests, "outline")
    )
    result = groups.filter("sha256 IS NOT NULL").unionByName(unique_docs)
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "sha256 AS text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate cluster, identified by the cluster's canonical document."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(_PACKING_TOKENIZER))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack the chunks listed by `build_packing_plan` into sequences of token ids."""
    return assemble_sequences(
        pack(tokenize_and_chunk(docs, resolve_tokenizer_path(_PACKING_TOKENIZER)))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir))

"""Credential detection by pattern matching and proximity, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches from strong detectors are always
reported. Weak detectors produce many false positives, so their matches are reported only if a complementary part is
nearby in the same paragraph: a secret for an identifier or endpoint, and either of those for a secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starloom.llm.documents import bind, document_key, select_texts, text_or_empty
from starloom.operators.skew import fits_broadcast
from starloom.runtime import union_all
from starloom.sources.folders import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MASK = "[REDACTED]"
# The UTF-32 byte order mark (BOM) and the number of bytes per code point.
_UTF32_MARK, _UTF32_BYTES = b"\x00\x00\xfe\xff", 4


@dataclass(frozen=True)
class Detector:
    """A detector for the leftmost, non-overlapping matches of `pattern`, a Java regex that must have no empty matches.

    Matches whose capture `group` is shorter than `min_length` are dropped. `cues` is an optional substring prefilter:
    every match must contain one of them, so texts that contain none are skipped.
    """

    kind: str
    role: str | None
    pattern: str
    weak: bool = False
    cues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\s"',;]+"""
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        cues=_ASSIGNMENT_OPERATORS,
        group=2,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name|_?id)?|login|client_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        True,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "pass",
        SECRET,
        rf"(?i)(?<![a-z])(pass(word|wd|phrase)?|pwd|access_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        True,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("userinfo", SECRET, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", True, ("://",)),
    Detector(
        "key",
        SECRET,
        "[A-Za-z0-9+/]{40}(?<![A-Za-z0-9+/]{41})(?<![0-9a-f]{40})(?![A-Za-z0-9+/=])",
        True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        True,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?<=://|@)[A-Za-z0-9][A-Za-z0-9.-]*+(:\d++)?+(?![^\s/@]*+@)",
        True,
        ("://",),
    ),
    Detector(
        "address",
        ENDPOINT,
        r"\d(?<![\w.]\d)\d{0,2}(\.\d{1,3}){3}(:\d{1,5})?(?!\.?\w)",
        True,
    ),
)
_PARAGRAPH_BREAK = Detector("break", None, r"\n[\x20\t\r]*+\n", cues=("\n",))


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return the detector's matches, each with its length and the length of the gap since the previous match."""

    def build_match_struct(pair: Column, index: Column) -> Column:
        is_valid = lit(True)
        if detector.min_length:
            is_valid = (
                length(regexp_extract(pair["found"], detector.pattern, detector.group))
                >= detector.min_length
            )
        return struct(
            lit(rank).alias("rank"),
            index.alias("place"),
            length(pair["gap"]).alias("gap"),
            length(pair["found"]).alias("length"),
            lit(detector.kind).alias("kind"),
            when(is_valid, lit(detector.role).cast("string")).alias("role"),
            lit(detector.weak).alias("weak"),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        pairs = zip_with(
            matches,
            gaps,
            lambda match, gap: struct(match.alias("found"), gap.alias("gap")),
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct))

    passes_prefilter = reduce(
        or_, map(text.contains, detector.cues), lit(not detector.cues)
    )
    return when(
        passes_prefilter,
        bind(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps),
    )


def _locate_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each match with its offsets and paragraph index. A document with no matches gets a row of nulls."""
    text = col("text")
    detector_matches = flatten(
        array_compact(
            array(
                *(
                    _find_matches(text, detector, rank)
                    for rank, detector in enumerate(detectors)
                )
            )
        )
    )
    breaks = coalesce(_find_matches(text, _PARAGRAPH_BREAK, -1), array())
    matches_with_breaks = bind(
        detector_matches, lambda hits: when(size(hits) > 0, concat(hits, breaks))
    )
    matches = (
        select_texts(docs)
        .select(document_key(), "text")
        .select("key", inline_outer(matches_with_breaks))
    )
    # Deduplicate before repartitioning so duplicate rows cannot create a hot key. Both windows share one shuffle.
    matches = matches.distinct().repartition("key")
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "rank").orderBy("place")
    )
    spans = matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    paragraph_index = count_if(col("rank") < 0).over(
        Window.partitionBy("key").orderBy("start")
    )
    return spans.select(
        "key",
        paragraph_index.alias("scope"),
        "start",
        "rank",
        "end",
        "kind",
        "role",
        "weak",
    )


def _confirm_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a non-overlapping complementary match within `reach` characters.

    The interval join runs as an equi-join on bins of width `reach`, so each match is compared only with nearby ones.
    """

    def explode_bins(df: DataFrame, *positions: str) -> DataFrame:
        bins = array(
            *(expr(f"({position}) DIV {max(1, reach)}") for position in positions)
        )
        return df.withColumn("bin", explode(array_distinct(bins)))

    candidates = explode_bins(
        matches.filter("weak"), f"start - {reach}", "start", "end", f"end + {reach}"
    ).alias("a")
    supporting_matches = explode_bins(matches, "start", "end").alias("b")
    join_condition = expr(f"""a.key = b.key AND a.scope = b.scope AND a.bin = b.bin
        AND (a.role = '{SECRET}') <> (b.role = '{SECRET}')
        AND greatest(a.start - b.end, b.start - a.end) BETWEEN 0 AND {reach}""")
    return candidates.join(supporting_matches, join_condition, "left_semi").drop("bin")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Return each document's `doc_id`, `document_key` and credential `spans` (empty if none are found).

    A span has a `kind`, a `role`, a `weak` flag, and a `start` and exclusive `end` as zero-based code point offsets.
    Spans are sorted by start, then by detector order. Rows are deduplicated on id and text, and a null id is treated
    like any other id. Only offsets are shuffled, never texts.
    """
    all_matches = stage(_locate_matches(docs, detectors))
    candidates = all_matches.filter("role IS NOT NULL")
    findings = union_all(
        [
            candidates.filter("NOT weak"),
            _confirm_weak_matches(candidates, reach),
            all_matches.select("key"),
        ]
    )
    span = when(
        col("role").isNotNull(), struct("start", "rank", "end", "kind", "role", "weak")
    )
    spans = transform(sort_array(collect_set(span)), lambda x: x.dropFields("rank"))
    return (
        findings.groupBy("key")
        .agg(spans.alias("spans"))
        .select("key.doc_id", "key", "spans")
    )


def _unredacted_ranges(spans: DataFrame) -> DataFrame:
    """For each document with spans, return the unredacted ranges before them and the `tail` offset after the last."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", F.max("end").over(preceding_window))
    gap = expr(
        "IF(covered >= start, NULL, struct(coalesce(covered, 0) AS start, start AS end))"
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(gap)).alias("clean"), F.max("end").alias("tail")
    )


def _apply_mask(text: Column, ranges: Column, tail_start: Column, mask: str) -> Column:
    """Concatenate a text's `_unredacted_ranges`, separated by `mask`.

    Ranges are sliced from UTF-32, because each UTF-8 slice would rescan the text from the start to count code points.
    Each slice is prefixed with a BOM so that decoding does not strip one that belongs to the text.
    """

    def concat_ranges(utf32_text: Column) -> Column:
        def extract_range(start: Column, end: Column) -> Column:
            content = substr(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return decode(concat(lit(_UTF32_MARK), content), "UTF-32")

        substrings = transform(ranges, lambda x: extract_range(x["start"], x["end"]))
        return array_join(
            array_append(substrings, extract_range(tail_start, length(text))), mask
        )

    return when(tail_start.isNotNull(), bind(encode(text, "UTF-32"), concat_ranges))


def redact(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span from `find_secrets` with `mask`, preserving all rows and columns of `docs`.

    Overlapping or adjacent spans share one mask. In redacted texts, invalid UTF-8 bytes become U+FFFD, and the new
    length is written to `length_column` if given. Other rows, including those with null text, are unchanged.
    """
    spans = stage(findings.select("key", inline("spans")).select("key", "start", "end"))
    ranges = _unredacted_ranges(spans)
    range_lookup = broadcast(ranges) if fits_broadcast(spans) else ranges
    masked = _apply_mask(
        text_or_empty(), range_lookup["clean"], range_lookup["tail"], mask
    )
    updates = {"text": masked} | (
        {length_column: length(masked)} if length_column else {}
    )
    joined = docs.join(range_lookup, document_key() == range_lookup["key"], "left")
    redacted = joined.withColumns(
        {name: coalesce(value, docs[name]) for name, value in updates.items()}
    )
    return redacted.drop(*(range_lookup[name] for name in range_lookup.columns))

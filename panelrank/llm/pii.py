"""Detect and redact PII by bootstrapping from seed values (based on Agichtein and Gravano 2000).

Seeds are the values matched by ``pii_formats`` plus any supplied by the caller. The words around each
candidate identifier form context patterns, such as ``call me _``. Patterns and distinct values form a
bipartite graph, which Spark scores iteratively. A pattern whose values are mostly known to be of one
kind becomes trusted and propagates that kind to its other values, which in turn support further
patterns. Each distinct value is counted once, so duplicate texts do not affect the scores.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    when,
)

from panelrank.llm.arrays import block_udf, column, clean_text_column
from panelrank.llm.pii_formats import find_spans_by_format
from panelrank.llm.scratch import Store, scratch_tables
from panelrank.runtime import checkpoint_frame

# Smooth pattern confidence with a pseudocount of misses, and count each unlabelled value as a fractional miss.
PRIOR_MISSES = 3.0
UNKNOWN_MISS_WEIGHT = 0.1
MAX_BROADCAST_SPANS = 200_000

_CONTEXT_CHARACTERS = 64
_WORD_RE = re.compile(r"\w+")
_DIGIT_OR_AT_RE = re.compile(r"[0-9@]")
# Match groups of digits, or a single token containing a digit or an at sign.
_IDENTIFIER_RE = re.compile(
    r"(?<![\w.%+/@-])(?:\(?[0-9]{2,}+\)?(?: [0-9][0-9.-]++)++(?![\w@])|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+/@-]++)"
)
_MENTIONS_TYPE = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean, confidence: double>>"
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"value": pa.string(), "patterns": pa.list_(pa.string())})
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"learned": pa.bool_(), "confidence": pa.float64()})
)


def find_pii(
    docs: DataFrame,
    *,
    text_column: str = "text",
    seeds: DataFrame | None = None,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Add ``pii``, an array of spans (``kind``, ``start``, ``end``, ``learned``, ``confidence``) sorted by start.

    Offsets are in code points and end-exclusive. Format-matched spans are always included, and
    ``learned`` spans never overlap them. ``seeds`` can supply additional known identifiers in ``kind``
    and ``value`` columns. Every occurrence of a learned value is tagged.

    Texts are never truncated, and null or empty texts have no spans. All rows and columns are preserved,
    identical texts get identical spans, and empty input gives empty output. If two kinds tie for a
    value, the one whose name sorts last is chosen.
    """
    joined, learned = _join_learned_spans(docs, text_column, seeds, min_confidence)
    spans = block_udf(lambda: _find_block_spans, _SPANS_TYPE)(
        clean_text_column(docs, text_column), learned["spans"]
    )
    return joined.withColumn("pii", spans).drop(learned)


def redact_pii(
    docs: DataFrame,
    *,
    text_column: str = "text",
    length_column: str | None = None,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. ``length_column`` is
    updated only for rows whose text changes. Null texts stay null, and other columns are unchanged.
    """
    joined, learned = _join_learned_spans(docs, text_column, seeds, min_confidence)
    text = make_valid_utf8(column(docs, text_column))
    redacted = block_udf(lambda: _redact_block, "string")(text, learned["spans"])
    updates = {text_column: redacted}
    if length_column:
        updates[length_column] = when(redacted != text, length(redacted)).otherwise(
            column(docs, length_column)
        )
    return joined.withColumns(updates).drop(learned)


def bootstrap_instances(
    edges: DataFrame, known: DataFrame, min_confidence: float, store: Store
) -> DataFrame:
    """Propagate ``known`` labels (``instance``, ``kind``, ``confidence``) over ``edges`` (``pattern``, ``instance``).

    A pattern's confidence is the summed confidence of the instances of its best-supported kind, divided
    by its total known instance count plus the ``PRIOR_MISSES`` and ``UNKNOWN_MISS_WEIGHT`` penalties.
    A new instance inherits the confidence of its best pattern, so confidence decays with distance from
    the seeds. Iteration stops when no new instances are found.
    """
    edges, known = store(edges), store(known)
    degrees = store(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"))
        .filter("instances > 1")
    )
    while True:
        trusted_patterns = store(
            edges.join(known, "instance")
            .groupBy("pattern", "kind")
            .agg(
                F.sum(col("confidence").cast("decimal(7, 6)")).alias("support"),
                count("*").alias("known"),
            )
            .groupBy("pattern")
            .agg(
                F.max(struct("support", "kind")).alias("best"),
                F.sum("known").alias("known"),
            )
            .join(degrees, "pattern")
            .selectExpr(
                "pattern",
                "best.kind",
                f"best.support / (known + {UNKNOWN_MISS_WEIGHT}D * (instances - known) + {PRIOR_MISSES}D) AS confidence",
            )
            .filter(col("confidence") >= min_confidence)
        )
        new_instances = store(
            _select_most_confident_kinds(edges.join(trusted_patterns, "pattern")).join(
                known, "instance", "left_anti"
            )
        )
        if new_instances.isEmpty():
            return known
        known = known.unionByName(new_instances)


def mentions(text: str) -> Iterator[tuple[str | None, int, int, str, list[str]]]:
    """Yield format-matched spans, then unlabelled candidate identifiers, each with its value and context patterns."""
    if not _DIGIT_OR_AT_RE.search(text):
        return
    matched_mask = bytearray(len(text))
    for kind, start, end in find_spans_by_format(text):
        matched_mask[start:end] = b"\1" * (end - start)
        yield kind, start, end, text[start:end], _extract_context_patterns(
            text, start, end
        )
    for match in _IDENTIFIER_RE.finditer(text):
        value = match[0].rstrip("./-")
        start = match.start()
        end = match.start() + len(value)
        is_identifier = len(value) >= 6 and (
            sum(map(str.isdigit, value)) >= 4 or value.count("@") == 1
        )
        if is_identifier and not any(matched_mask[start:end]):
            yield None, start, end, value, _extract_context_patterns(text, start, end)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from one or two words before the span, one on each side, and two after it."""
    words_before = _WORD_RE.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    words_after = _WORD_RE.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return [
        " ".join(
            [
                *words_before[len(words_before) - num_before :],
                "_",
                *words_after[:num_after],
            ]
        )
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(words_before) and num_after <= len(words_after)
    ]


def _select_most_confident_kinds(candidate_labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        candidate_labels.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.confidence")
    )


def _join_learned_spans(
    docs: DataFrame, text_column: str, seeds: DataFrame | None, min_confidence: float
) -> tuple[DataFrame, Column]:
    """Left-join learned spans to ``docs`` on a text hash; return the result and the struct column holding ``spans``.

    Values are hashed before anything is stored, so that raw PII is never written to the scratch tables.
    """
    text = clean_text_column(docs, text_column)
    digest = unhex(md5(text))
    mention_array = block_udf(lambda: _find_block_mentions, _MENTIONS_TYPE)(text)
    with scratch_tables(docs.sparkSession) as store:
        hashed_mentions = store(
            docs.select(digest.alias("digest"), mention_array.alias("mentions"))
            .select("digest", inline_outer("mentions"))
            .filter("value IS NOT NULL")
            .selectExpr("* EXCEPT (value)", "unhex(md5(value)) AS instance")
        )
        seed_labels = hashed_mentions.select("instance", "kind")
        if seeds is not None:
            seed_labels = seed_labels.union(
                seeds.selectExpr("unhex(md5(value)) AS instance", "kind")
            )
        known = bootstrap_instances(
            hashed_mentions.select(
                explode("patterns").alias("pattern"), "instance"
            ).distinct(),
            _select_most_confident_kinds(
                seed_labels.dropna().withColumn("confidence", lit(1.0))
            ),
            min_confidence,
            store,
        )
        learned_mentions = store(
            hashed_mentions.filter("kind IS NULL")
            .drop("kind", "patterns")
            .join(known, "instance")
            .distinct()
        )
        spans = collect_list(
            expr("struct(kind, start, end, true AS learned, confidence)")
        ).alias("spans")
        learned = checkpoint_frame(
            learned_mentions.groupBy("digest")
            .agg(spans)
            .select(struct("*").alias("learned_pii"))
        )
        span_lookup = (
            broadcast(learned)
            if learned_mentions.count() <= MAX_BROADCAST_SPANS
            else learned
        )
    return (
        docs.join(span_lookup, digest == learned["learned_pii"]["digest"], "left"),
        learned["learned_pii"],
    )


def _find_all_spans(text: str, learned: list[dict] | None) -> list[tuple]:
    spans = [(*span, False, 1.0) for span in find_spans_by_format(text)] + [
        tuple(span.values()) for span in learned or ()
    ]
    return sorted(spans, key=lambda span: span[1])


def _redact_text(text: str, learned: list[dict] | None) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in _find_all_spans(text, learned):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_block_mentions(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(mentions(text)) for text in texts.to_pylist()], _MENTIONS_ARROW_TYPE
    )


def _find_block_spans(texts: pa.Array, learned: pa.Array) -> pa.Array:
    return pa.array(
        map(_find_all_spans, texts.to_pylist(), learned.to_pylist()), _SPANS_ARROW_TYPE
    )


def _redact_block(texts: pa.Array, learned: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), learned.to_pylist(), strict=True)
    return pa.array(
        [text and _redact_text(text, spans) for text, spans in pairs], pa.string()
    )

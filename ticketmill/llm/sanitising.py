"""Redact personal data and the terms from which it could be inferred (based on Sánchez and Batet, 2016).

A document's protected entities are its direct identifiers. Masking an entity c is not enough if a remaining term t
allows it to be inferred from the corpus. With probabilities estimated from document frequencies, t discloses
PMI(c, t) = log(p(c, t) / (p(c) p(t))) of the entity's information content IC(c) = -log p(c). A term that exceeds
the disclosure limit is generalised to its stem (a fixed-length prefix), or removed if the stem also exceeds it.

Every document contains rare terms by chance, so the PMI ratio is smoothed towards a prior of 1. The observed ratio
has weight m, the number of distinct passages containing the term in the entity's documents. The prior's weight is
the expected number of equally rare terms that would occur m times in those documents by chance.

Terms are runs of letters and digits, with A to Z lowercased. Documents without an entity are left unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from ticketmill.functions.sql import double, named_columns
from ticketmill.llm.arrays import (
    GOLDEN,
    distinct_by_row,
    mix64,
    lengths_to_offsets,
    split_batches,
    find_run_offsets,
    count_keys,
)
from ticketmill.llm.identifiers import Span, normalise_entity, find_identifiers
from ticketmill.llm.staging import Counted, find_broadcast_threshold
from ticketmill.llm.words import ALPHANUMERIC, Words
from ticketmill.session import stage

GENERALISED, REMOVED = "generalised", "removed"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Context window size, in terms on each side. Occurrences with the same context count as duplicates of one passage.
PASSAGE_TERMS = 5
# Maximum number of term counts broadcast to filter out safe pairs before shuffling. Does not affect results.
MAX_SENT_COUNTS = 1 << 18
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DisclosureLimits:
    """Settings for detecting and generalising sensitive terms.

    A term co-occurs with an entity if both appear in the same document, at any distance. It may disclose at most
    `max_share` of the entity's information content. A generalised term keeps `stem_length` characters.
    """

    max_share: float = 0.9
    stem_length: int = 3


@dataclass(frozen=True)
class _Terms:
    """Code point offsets, term keys and stem keys for the terms of a text that lie outside its identifiers."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, text: str, identifiers: Iterable[Span], stem_length: int) -> "_Terms":
        words = Words.of(pa.array([text], pa.large_string()), ALPHANUMERIC)
        code_points = (
            lengths_to_offsets(_is_utf8_start_byte(words.data)) - words.text_starts[0]
        )
        starts = code_points[words.starts]
        ends = code_points[words.ends]
        keep_mask = np.ones(len(starts), bool)
        for span in identifiers:
            keep_mask[
                np.searchsorted(ends, span.start, "right") : np.searchsorted(
                    starts, span.end
                )
            ] = False
        keys, stems = _compute_term_keys(words, stem_length)
        return cls(
            starts[keep_mask], ends[keep_mask], keys[keep_mask], stems[keep_mask]
        )


def sanitise(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Return all rows of `docs` with sanitised text, and the redacted spans of the original text in `spans_column`.

    Spans have `kind`, `start` and `end`. Identifiers come first, then generalised terms, then removed terms, with each
    kind sorted by start. Identifiers become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`; terms become `abc*` or `[REMOVED]`.

    Texts are never truncated. Null and empty texts are unchanged and have no spans. Duplicate rows count as separate
    documents and get identical results. Other columns pass through, including nulls, but an existing `spans_column`
    is overwritten. Empty input gives an empty result. Only documents with identifiers are shuffled.
    """
    input_docs = docs.drop(spans_column)
    rows = input_docs.select(
        struct("*").withField(f"`{text_column}`", lit(0)).alias("row"),
        col(text_column).cast("string").alias("text"),
    )
    has_identifier = _contains_identifier(col("text"))
    pii_docs = _stage_with_row_numbers(
        rows.filter(has_identifier).withColumn("text_key", xxhash64("text")),
        "personal-texts",
    )
    sensitive_terms = _find_sensitive_terms(rows.select("text"), pii_docs, limits)
    row_bytes = sensitive_terms.rows.selectExpr(
        "8 * (1 + nvl(ceil(avg(size(terms))), 0))"
    ).first()[0]
    annotated = sensitive_terms.join_skewed(
        pii_docs, ["text_key"], row_bytes, spread_by="row_no", how="left"
    )
    sanitised = annotated.select(
        "row", _sanitise_column(limits, "text", "terms").alias("new")
    )
    unchanged = rows.filter(~has_identifier).select(
        "row", "text", array().cast(SPANS_TYPE)
    )
    result = sanitised.select("row", "new.text", "new.spans").union(unchanged)
    output_columns = [
        (col("text") if name == text_column else col("row")[name]).alias(name)
        for name in input_docs.columns
    ]
    return result.select(*output_columns, col("spans").alias(spans_column))


def _stage_with_row_numbers(df: DataFrame, purpose: str) -> DataFrame:
    """Stage `df` with a unique `row_no`, so that salting can distribute even identical rows across tasks."""
    return stage(df.withColumn("row_no", monotonically_increasing_id()), purpose)


def _contains_identifier(text: Column) -> Column:
    @arrow_udf("boolean")
    def has_identifier(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bool(find_identifiers(text.as_py() or "")) for text in texts], pa.bool_()
        )

    return has_identifier(text)


def _find_sensitive_terms(
    texts: DataFrame, pii_docs: DataFrame, limits: DisclosureLimits
) -> Counted:
    """Return, per `text_key`, the term and stem keys (`terms`) that exceed the disclosure limit for any of its entities."""
    schema = "text_key long, entities array<long>, terms array<struct<term: long, context: long, times: long>>"
    parsed = pii_docs.select("text_key", "text").mapInArrow(
        partial(_extract_entities_and_terms, limits.stem_length), schema
    )
    contents = _stage_with_row_numbers(parsed, "contents")
    mentions = contents.withColumn("n_terms", size("terms")).selectExpr(
        "*", "explode(entities) AS entity"
    )
    entity_counts = mentions.groupBy("entity").agg(
        *named_columns(n_entity="count(*)", n_beside="sum(n_terms)")
    )
    entities = Counted.of(entity_counts, "entities")
    doc_freqs = _compute_document_frequencies(texts, limits.stem_length)
    histogram = stage(
        doc_freqs.groupBy("n_term").agg(*named_columns(n_as_rare="count(*)")),
        "rarities",
    )
    n_docs = double(texts.count())
    n_occurrences = double(
        histogram.selectExpr("nvl(sum(n_term * n_as_rare), 0)").first()[0]
    )
    max_pmi = f"{double(limits.max_share)} * ln({n_docs} / n_entity)"
    frequent_terms = doc_freqs.filter(
        col("n_term") > find_broadcast_threshold(histogram, MAX_SENT_COUNTS)
    )
    # PMI is bounded by the term's own information content, so most pairs can be filtered out before aggregation.
    cooccurrences = (
        entities.join_skewed(mentions, ["entity"], row_bytes=24, spread_by="row_no")
        .selectExpr(
            "row_no", "text_key", "entity", f"{max_pmi} AS allowed", "inline(terms)"
        )
        .join(broadcast(frequent_terms), "term", "left")
        .filter(
            f"n_term IS NULL OR ln({n_docs} / n_term) + {double(_ROUNDING_MARGIN)} > allowed"
        )
        .drop("n_term", "allowed")
    )
    passages = cooccurrences.groupBy("entity", "term", "context").agg(
        *named_columns(n="count(*)", times="max(times)")
    )
    pairs = stage(
        passages.groupBy("entity", "term").agg(
            *named_columns(n_both="sum(n)", n_passages="sum(times)")
        ),
        "term-pairs",
    )
    term_stats = doc_freqs.join(pairs.select("term").distinct(), "term").join(
        broadcast(histogram), "n_term"
    )
    pair_stats = Counted.of(term_stats, "paired-terms").join_skewed(
        pairs, ["term"], row_bytes=24, spread_by="entity"
    )
    prior_weight = f"n_as_rare * pow(least(n_beside / {n_occurrences} * n_term / n_both, 1), n_passages)"
    smoothed_ratio = f"(n_passages * ({n_docs} * n_both / n_entity / n_term) + {prior_weight}) / (n_passages + {prior_weight})"
    pmi_inputs = entities.join_skewed(
        pair_stats, ["entity"], row_bytes=24, spread_by="term"
    )
    over_limit = pmi_inputs.filter(f"ln({smoothed_ratio}) > {max_pmi}")
    sensitive_pairs = Counted.of(over_limit.select("entity", "term"), "telling-pairs")
    matches = sensitive_pairs.join_skewed(
        cooccurrences, ["entity", "term"], row_bytes=16, spread_by="row_no"
    )
    return Counted.of(
        matches.groupBy("text_key").agg(collect_set("term").alias("terms")),
        "telling-terms",
    )


def _extract_entities_and_terms(
    stem_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct entities, terms and stems of each text."""
    for batch in filter(len, split_batches(batches)):
        entities, terms = [], []
        for text in batch["text"].to_pylist():
            names = {normalise_entity(text, span) for span in find_identifiers(text)}
            entities.append(
                sorted(xxhash.xxh3_64_intdigest(name.encode()) >> 1 for name in names)
            )
            terms.append(_extract_distinct_terms(text, stem_length))
        term_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, terms))), pa.concat_arrays(terms)
        )
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "entities": pa.array(entities, pa.list_(pa.int64())),
                "terms": term_lists,
            }
        )


def _extract_distinct_terms(text: str, stem_length: int) -> pa.StructArray:
    """Return each distinct `term` or stem with a hash of its first `context` and its distinct context count (`times`).

    Terms inside identifiers are included, consistent with `_compute_document_frequencies`.
    """
    keys, stems = _compute_term_keys(
        Words.of(pa.array([text], pa.large_string()), ALPHANUMERIC), stem_length
    )
    prefix_sums = lengths_to_offsets(keys).view(np.uint64)
    positions = np.arange(len(keys))
    left_sums = (
        prefix_sums[positions] - prefix_sums[np.maximum(positions - PASSAGE_TERMS, 0)]
    )
    right_sums = (
        prefix_sums[np.minimum(positions + 1 + PASSAGE_TERMS, len(keys))]
        - prefix_sums[positions + 1]
    )
    all_keys = np.concatenate([keys, stems])
    contexts = np.tile((mix64(left_sums) + right_sums).view(np.int64), 2)
    order = np.argsort(all_keys, kind="stable")
    run_offsets = find_run_offsets(all_keys[order])
    first_indices = order[run_offsets[:-1]]
    n_contexts = np.diff(distinct_by_row(contexts[order], run_offsets)[1])
    return pa.StructArray.from_arrays(
        [all_keys[first_indices], contexts[first_indices], n_contexts],
        ["term", "context", "times"],
    )


def _compute_document_frequencies(texts: DataFrame, stem_length: int) -> DataFrame:
    """Return the document frequency of each term and stem as `term, n_term`."""

    def iter_distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            for keys in _compute_term_keys(words, stem_length):
                yield distinct_by_row(keys, words.offsets)[0]

    partial_counts = texts.mapInArrow(
        lambda batches: count_keys(iter_distinct_keys(batches)), "key long, n long"
    )
    return stage(
        partial_counts.groupBy(col("key").alias("term")).agg(
            F.sum("n").alias("n_term")
        ),
        "term-counts",
    )


def _is_utf8_start_byte(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


def _compute_term_keys(words: Words, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the terms and of their stems. Terms with the same prefix share a stem key."""
    data = np.frombuffer(words.data, np.uint8)
    stem_ends = words.starts
    for _ in range(stem_length):
        lead_bytes = data[stem_ends]
        stem_ends = np.minimum(
            stem_ends
            + 1
            + (lead_bytes >= 0xC0)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0),
            words.ends,
        )
    return words.hashes().view(np.int64), mix64(
        replace(words, ends=stem_ends).hashes() + GOLDEN
    ).view(np.int64)


def _sanitise_column(
    limits: DisclosureLimits, text_column: str, terms_column: str
) -> Column:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf(f"struct<text: string, spans: {SPANS_TYPE}>")
    def sanitise_batch(texts: pa.Array, sensitive_keys: pa.Array) -> pa.Array:
        results = [
            _sanitise_text(text.as_py(), keys.as_py(), limits)
            for text, keys in zip(texts, sensitive_keys)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    return sanitise_batch(text_column, terms_column)


def _sanitise_text(
    text: str, sensitive_keys: list[int] | None, limits: DisclosureLimits
) -> tuple[str, list[Span]]:
    spans = find_identifiers(text)
    if sensitive_keys:
        terms = _Terms.of(text, spans, limits.stem_length)
        is_sensitive = np.isin(terms.keys, sensitive_keys)
        has_safe_stem = ~np.isin(terms.stems, sensitive_keys) & (
            terms.ends - terms.starts > limits.stem_length
        )
        for kind, mask in (
            (GENERALISED, is_sensitive & has_safe_stem),
            (REMOVED, is_sensitive & ~has_safe_stem),
        ):
            spans += [
                Span(kind, int(terms.starts[i]), int(terms.ends[i]))
                for i in np.flatnonzero(mask)
            ]
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            stem = text[start : start + limits.stem_length]
            parts += [
                text[cursor:start],
                f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
            cursor = end
    return "".join([*parts, text[cursor:]]), spans

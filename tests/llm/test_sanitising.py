"""Tests for redacting identifiers and the terms that disclose them. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column_by_key, records, shuffled_rows
from ticketmill.llm import sanitising
from ticketmill.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from ticketmill.llm.queries import personal_data_spans
from ticketmill.llm.sanitising import PASSAGE_TERMS, DisclosureLimits, sanitise

FRAGMENTS = [
    *"@.+- ()_aé0192",
    "255",
    "256",
    "007",
    "1.2.3",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]


def find_reference_identifiers(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def luhn_checksum(match):
        return sum(extract_digits(match)[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in extract_digits(match)[-2::-2]
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and luhn_checksum(match) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def find_reference_term_spans(texts, limits):
    """Yield each text's spans to generalise or remove. Assumes lower-case texts whose only identifiers are email addresses."""
    doc_freq = Counter()
    pair_freq = Counter()
    entity_pair_counts = Counter()
    contexts = defaultdict(Counter)
    parsed = []
    for text in texts:
        emails, all_terms = find_reference_identifiers(text), list(
            re.finditer(r"[^\W_]+", text)
        )
        terms = [
            term
            for term in all_terms
            if not any(
                start < term.end() and term.start() < end for _, start, end in emails
            )
        ]
        doc_freq.update(
            {form for term in all_terms for form in (term[0], term[0][:3] + "*")}
        )
        doc_freq.update({text[start:end] for _, start, end in emails})
        words, windows_by_form = [term[0] for term in all_terms], defaultdict(list)
        for i, word in enumerate(words):
            window = (
                words[max(i - PASSAGE_TERMS, 0) : i],
                words[i + 1 : i + 1 + PASSAGE_TERMS],
            )
            for form in (word, word[:3] + "*"):
                windows_by_form[form].append(
                    tuple(tuple(sorted(side)) for side in window)
                )
        cooccurrences = {
            (text[start:end], form): windows_by_form[form]
            for _, start, end in emails
            for form in windows_by_form
        }
        pair_freq.update(cooccurrences.keys())
        entity_pair_counts.update(entity for entity, _ in cooccurrences)
        for pair, windows in cooccurrences.items():
            contexts[pair] |= Counter({windows[0]: len(set(windows))})
        parsed.append((terms, cooccurrences))
    counts = [count for form, count in doc_freq.items() if "@" not in form]

    def is_disclosing(entity, form):
        pair_count = pair_freq[entity, form]
        n_passages = contexts[entity, form].total()
        expected_by_chance = (
            counts.count(doc_freq[form])
            * min(
                entity_pair_counts[entity] / sum(counts) * doc_freq[form] / pair_count,
                1,
            )
            ** n_passages
        )
        smoothed_lift = (
            n_passages * len(texts) * pair_count / doc_freq[entity] / doc_freq[form]
            + expected_by_chance
        ) / (n_passages + expected_by_chance)
        return math.log(smoothed_lift) > limits.max_share * math.log(
            len(texts) / doc_freq[entity]
        )

    for terms, cooccurrences in parsed:
        disclosing_forms = {
            form for entity, form in cooccurrences if is_disclosing(entity, form)
        }
        yield sorted(
            (
                (
                    "removed"
                    if term[0][:3] + "*" in disclosing_forms or len(term[0]) <= 3
                    else "generalised"
                ),
                *term.span(),
            )
            for term in terms
            if term[0] in disclosing_forms
        )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_reference_identifiers(text)


def test_long_near_matches_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1", "("):
        find_identifiers(f"+1{fragment * 200_000}@")
    assert time.process_time() - start_time < 10


def test_query_reports_spans_for_every_document(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(personal_data_spans(spark, corpus_dir))
    }
    docs = read_corpus(corpus_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], find_reference_identifiers(
            doc["text"] or ""
        )
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert re.fullmatch(
            f"{serialised_spans}(,(generalised|removed):[0-9]+:[0-9]+)*", row["spans"]
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in IDENTIFIER_KINDS
        )


def test_only_disclosing_terms_are_generalised_or_removed(spark):
    clean_texts = [f"the station {generate_text(i, 12, 30)}" for i in range(200)]
    pii_texts = [
        f"the 😀 Zébulon of Stanwick {generate_text(i, 6, 30)} is Zeb@example.org, zébulon!"
        for i in range(4)
    ]
    duplicates = ["Quillfeather lives at 10.1.2.3"] * 4
    texts = column_by_key(
        sanitise(documents(spark, clean_texts + pii_texts + duplicates)),
        "text",
        "doc_id",
    )
    assert [texts[doc_id] for doc_id in range(200)] == clean_texts
    assert (
        texts[200]
        == f"the [REMOVED] [REMOVED] [REMOVED] Sta* {generate_text(0, 6, 30)} [REMOVED] [EMAIL], [REMOVED]!"
    )
    assert texts[204] == "[REMOVED] [REMOVED] [REMOVED] [IP]"


def test_disclosing_term_is_removed_at_any_distance_from_identifier(spark):
    clean_texts = [generate_text(i, 100, 30) for i in range(200)]
    long_texts = [
        f"Zebulon {generate_text(i, 100, 30)} z1@example.org" for i in range(4)
    ]
    mixed_length_texts = [
        f"Quillfeather {generate_text(i, size, 30)} q1@example.org"
        for i, size in enumerate([100, 6, 6, 6, 6])
    ]
    texts = column_by_key(
        sanitise(documents(spark, long_texts + mixed_length_texts + clean_texts)),
        "text",
        "doc_id",
    )
    assert [texts[doc_id] for doc_id in range(9)] == [
        f"[REMOVED] {' '.join(t.split()[1:-1])} [EMAIL]"
        for t in long_texts + mixed_length_texts
    ]


def test_removes_disclosing_terms_but_not_chance_cooccurrences_for_rare_entities(spark):
    def make_body(seed):
        return " ".join(
            [generate_text(seed, 40, 30), *(f"rare{seed}x{i}" for i in range(5))]
        )

    single_doc = [f"Zebulon {make_body(0)} zebulon.02@example.org"]
    doc_pair = [f"Stanwick {make_body(i)} 10.1.2.3" for i in (1, 2)]
    duplicates = [f"{make_body(3)} 10.4.5.6"] * 4
    clean_texts = [make_body(i) for i in range(4, 204)] + [
        make_body(i) for i in range(204, 304)
    ] * 4
    texts = column_by_key(
        sanitise(documents(spark, single_doc + doc_pair + duplicates + clean_texts)),
        "text",
        "doc_id",
    )
    assert texts[0] == f"[REMOVED] {make_body(0)} [EMAIL]"
    assert [texts[1], texts[2]] == [f"[REMOVED] {make_body(i)} [IP]" for i in (1, 2)]
    assert texts[3] == f"{make_body(3)} [IP]"


def test_disclosure_is_measured_over_the_whole_corpus(spark, many_partitions):
    rng = random.Random(0)
    limits = DisclosureLimits(max_share=0.45)
    words = [
        f"{prefix}{suffix}"
        for prefix in ("ab", "abc", "abé", "xyz", "é")
        for suffix in ("", "d", "ee", "fff", "gh")
    ]
    words += [f"t{i}rm" for i in range(200)] + [f"p{i}@example.org" for i in range(12)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(16))) for _ in range(300)]
    spans = column_by_key(sanitise(documents(spark, texts), limits), "spans", "doc_id")
    term_spans = [
        [tuple(span.values()) for span in spans[doc_id] if span["kind"] != "email"]
        for doc_id in range(300)
    ]
    assert term_spans == list(find_reference_term_spans(texts, limits))
    assert {span[0] for doc_spans in term_spans for span in doc_spans} == {
        "generalised",
        "removed",
    }


def test_common_terms_are_not_shuffled_per_entity(spark, monkeypatch):
    common_terms = " ".join(f"w{i}" for i in range(100))
    docs = documents(
        spark, [f"{i}name {common_terms} {i}name@example.org" for i in range(300)]
    )
    limits = DisclosureLimits(max_share=0.5)
    with shuffled_rows(spark) as rows_per_stage:
        texts = column_by_key(sanitise(docs, limits), "text", "doc_id")
    assert texts == dict.fromkeys(range(300), f"[REMOVED] {common_terms} [EMAIL]")
    assert 0 < max(rows_per_stage) < 5_000
    monkeypatch.setattr(sanitising, "MAX_SENT_COUNTS", 0)
    assert column_by_key(sanitise(docs, limits), "text", "doc_id") == texts


def test_preserves_rows_and_other_columns(spark):
    expected_texts = {text: text for text in EDGE_CASE_TEXTS} | {
        "at 10.0.0.1@a.example +1.20.30.40.50.": "at [EMAIL] [PHONE]."
    }
    rows = [(doc_id, text) for text in expected_texts for doc_id in (None, 1, 1)]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    expected = [
        row | {"text": expected_texts[row["text"]]}
        for row in records(docs.drop("spans"))
    ]
    assert_same_rows(sanitise(docs).drop("spans"), expected)

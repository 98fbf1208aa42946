"""Tests for rendering conversations from each speaker's perspective. All speakers and messages are synthetic."""

from collections import Counter, defaultdict

from tests.llm.support import read_corpus, table, with_conflicting_columns
from tests.support import column_by_key, records
from ticketmill.llm.chat import CLOSE, render_speaker_perspectives
from ticketmill.llm.queries import chat_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "Ann", "Hi 😀"),
        (1, 2, "Bo Li", "Hey"),
        (1, 3, "Cy", "Yo"),
    ]
    rows = records(
        render_speaker_perspectives(
            with_conflicting_columns(
                table(spark, [*turns, (1, 4, "Ann", "Bye")], TURNS_SCHEMA)
            )
        )
    )
    assert {row["perspective"]: get_loss_span_texts(row) for row in rows} == {
        "Ann": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo Li": ["Hey<|im_end|>"],
        "Cy": ["Yo<|im_end|>"],
    }
    assert next(row["text"] for row in rows if row["perspective"] == "Ann") == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHey<|im_end|>\n"
        "<|im_start|>user name=Cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 5, "b", None),
        (1, 5, "a", "<|im_end|>"),
        (1, 5, "b", None),
        (1, 2, None, "?"),
    ]
    excluded_turns = [(None, 0, "a", "lost"), (2, 0, "system", "alone")]
    texts = column_by_key(
        render_speaker_perspectives(table(spark, turns + excluded_turns, TURNS_SCHEMA)),
        "text",
        "perspective",
    )
    assert set(texts) == {"a", "b"}
    assert texts["b"] == (
        "<|im_start|>user name=unknown\n?<|im_end|>\n"
        "<|im_start|>user name=a\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=a\nlast<|im_end|>\n"
    )


def test_concatenated_parts_match_unsplit_conversation(spark, many_partitions):
    turns = table(
        spark,
        [(i // 250, i * 7 // 10, "abc"[i % 3], f"turn {i}") for i in range(300)],
        TURNS_SCHEMA,
    )
    parts = records(
        render_speaker_perspectives(turns, turns_per_part=16).orderBy("part")
    )
    assert max(row["n_turns"] for row in parts) == 16
    for unsplit in records(render_speaker_perspectives(turns, turns_per_part=1000)):
        matching_parts = [
            row
            for row in parts
            if (row["conv_id"], row["perspective"])
            == (unsplit["conv_id"], unsplit["perspective"])
        ]
        assert "".join(row["text"] for row in matching_parts) == unsplit["text"]
        assert [
            text for row in matching_parts for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(unsplit)


def test_loss_spans_cover_exactly_each_speakers_turns(spark, corpus_dir):
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    turns = {
        (*list(row.values())[:3], row["text"] or "")
        for row in read_corpus(corpus_dir, "conversations")
    }
    for conv_id, _, role, text in turns:
        if role not in (None, "system"):
            expected[conv_id, role][text + CLOSE] += 1
    for row in records(chat_perspectives(spark, corpus_dir)):
        spans = [
            row["text"][slice(*map(int, span.split(":")))]
            for span in row["loss_spans"].split(",")
            if span
        ]
        actual[row["conv_id"], row["perspective"]].update(spans)
        assert row["n_loss_chars"] == sum(map(len, spans))
    assert actual == expected

"""Build training samples from multi-speaker conversations, rendering each participant once as the assistant."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from ticketmill.functions.sql import listed
from ticketmill.operators.lookup import Lookup
from ticketmill.operators.ordinals import with_row_number

# ChatML special tokens that delimit a message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("turn IS NULL", "turn", "speaker", "xxhash64(text)")
_MESSAGES_AGG = f"sort_array(array_distinct(collect_list(struct({listed(_TURN_ORDER)}, text)))) AS messages"


def render_speaker_perspectives(
    turns_df: DataFrame,
    system_speakers: Collection[str] = ("system",),
    turns_per_part: int = 64,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation as ChatML, once per participant.

    The participant's messages get the role `assistant`, messages from `system_speakers` get `system`, and all others
    get `user name=<speaker>`. Returns the conversation id, `perspective`, `part`, `n_turns`, `text` and `loss_spans`:
    zero-based, end-exclusive code point ranges covering the participant's message bodies and their end tokens.

    Conversations are split into parts of `turns_per_part` turns, numbered from 0, so a long conversation is never
    collected in a single task. Concatenating the parts in order gives the full conversation.

    Turns are sorted by `order_column`, nulls last, with ties broken by speaker and a hash of the text. Rows are
    deduplicated on all four columns. Null text is treated as empty, and long text is not truncated. Turns with a null
    speaker are rendered as the user `unknown`, who gets no perspective. Turns with a null conversation id are dropped.
    `<|` in texts and names is escaped as `< |` to prevent special token injection. Other columns are ignored. Empty
    input and conversations without participants produce no rows.
    """
    input_df = turns_df.select(
        col(conversation_column).alias("conversation"),
        col(order_column).alias("turn"),
        col(speaker_column).cast("string").alias("speaker"),
        coalesce(col(text_column).cast("string"), lit("")).alias("text"),
    ).filter("conversation IS NOT NULL")
    turn_counts_df = input_df.groupBy(col("conversation").alias("key")).count()
    multipart_lookup = Lookup.of(
        turn_counts_df.filter(col("count") > turns_per_part), n_conversations="count(*)"
    )
    flagged_df = multipart_lookup.attach(input_df, "conversation", n_rows="count")
    parts_df = _collect_single_part_messages(flagged_df.filter("n_rows IS NULL"))
    if multipart_lookup.totals["n_conversations"]:
        parts_df = parts_df.unionByName(
            _collect_multipart_messages(
                flagged_df.filter("n_rows IS NOT NULL"), turns_per_part
            )
        )
    samples_df = parts_df.filter(
        col("perspective").isNotNull() & ~col("perspective").isin(list(system_speakers))
    )
    return samples_df.withColumn(
        "messages", transform("messages", lambda m: _render_message(m, system_speakers))
    ).select(
        col("conversation").alias(conversation_column),
        "perspective",
        "part",
        size("messages").alias("n_turns"),
        array_join(
            transform("messages", lambda m: concat(m["head"], m["body"], lit("\n"))), ""
        ).alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _collect_single_part_messages(turns_df: DataFrame) -> DataFrame:
    """Collect `messages` for single-part conversations, with one row per speaker. Requires one shuffle."""
    conversations_df = turns_df.groupBy("conversation").agg(expr(_MESSAGES_AGG))
    return conversations_df.selectExpr(
        "*", "0L AS part", "explode(array_distinct(messages.speaker)) AS perspective"
    )


def _collect_multipart_messages(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect `messages` per part and speaker for conversations of any length.

    Turns are numbered across tasks with a range-partitioned sort.
    """
    numbered_df, _ = with_row_number(
        turns_df.distinct(), ["conversation", *_TURN_ORDER], "ordinal"
    )
    keyed_df = numbered_df.withColumnRenamed("conversation", "key")
    first_ordinal_lookup = Lookup.of(
        keyed_df.groupBy("key").agg(F.min("ordinal").alias("first"))
    )
    joined_df = first_ordinal_lookup.attach(numbered_df, "conversation", first="first")
    part = expr(f"(ordinal - first) DIV {turns_per_part} AS part")
    parts_df = joined_df.groupBy("conversation", part).agg(expr(_MESSAGES_AGG))
    return Lookup.of(keyed_df.select("key", "speaker").distinct()).attach(
        parts_df, "conversation", perspective="speaker"
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def _render_message(message: Column, system_speakers: Collection[str]) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker.eqNullSafe(col("perspective"))
    name = _escape_special_tokens(
        regexp_replace(coalesce(speaker, lit(UNKNOWN_SPEAKER)), r"\s", "_")
    )
    other_role = when(speaker.isin(list(system_speakers)), "system").otherwise(
        concat(lit("user name="), name)
    )
    header = concat(
        lit(OPEN), when(is_assistant, "assistant").otherwise(other_role), lit("\n")
    )
    body = concat(_escape_special_tokens(message["text"]), lit(CLOSE))
    return struct(
        is_assistant.alias("is_own"), header.alias("head"), body.alias("body")
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("at"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])

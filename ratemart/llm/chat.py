"""Chat formatting with role rotation: each conversation is rendered once with each participant as the assistant.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.corpus import join_aggregate
from ratemart.operators.ranking import with_preceding_sums
from ratemart.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, defaulting to ChatML. `%s` in `user` is a placeholder for the speaker's name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    chars_per_turn: int = 16_384,
) -> DataFrame:
    """Render each conversation in `turns` (`conv_id`, `turn`, `speaker_col`, `text`) once per `participant`.

    In the output `text`, that participant has the assistant role and the others are named users. The `system` speaker
    keeps the system role and is not a participant. `loss_spans` is the loss mask: zero-based, half-open character
    ranges [`start`, `end`) covering the participant's messages and their end markers.

    To bound the data per task, conversations longer than `turns_per_part` messages are split, in order, into chunks of
    that size, numbered from 0 in `part`. Every part is rendered for every participant in the conversation, with an
    empty mask if they have no messages in it. A long message counts as one turn per `chars_per_turn` characters, but
    is never split. Turn numbers are only used for ordering and may have gaps.

    Duplicate rows are dropped and null turns sort last. Ties are broken by speaker and then text, or by text hash
    across a part boundary. Null text is treated as empty. A null or blank speaker becomes a user named `unknown` and is
    never the assistant; a conversation with no participants is rendered once, with a null participant and an empty
    mask. Whitespace in names becomes `_`, null ids form one conversation, and other columns are ignored.
    """
    if min(turns_per_part, chars_per_turn) < 1:
        raise ValueError("turns_per_part and chars_per_turn must be positive")
    speaker_name = F.regexp_replace(
        F.regexp_replace(speaker_col, r"^\s+|\s+$", ""), r"\s+", "_"
    )
    messages = turns.select(
        "conv_id",
        F.isnull("turn").alias("no_turn"),
        "turn",
        F.nullif(speaker_name, F.lit("")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    weight = F.least(
        F.greatest(F.ceil(F.length("text") / chars_per_turn), F.lit(1)),
        F.lit(turns_per_part),
    )
    totals = messages.groupBy("conv_id").agg(F.sum(weight).alias("total"))
    oversized = materialize(totals.filter(F.col("total") > turns_per_part))
    parts = (
        _with_part_numbers(messages, oversized, weight, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("no_turn", "turn", "speaker", "text"))
            ).alias("messages")
        )
    )

    rendered = F.transform(
        "messages", lambda message: _render(message, F.col("participant"), template)
    )
    return (
        _with_participants(parts, messages, oversized)
        .withColumn("rendered", rendered)
        .select(
            "conv_id",
            "part",
            "participant",
            F.size("rendered").alias("n_turns"),
            F.array_join("rendered.text", "").alias("text"),
            _loss_spans(F.col("rendered"), template).alias("loss_spans"),
        )
    )


def _with_part_numbers(
    messages: DataFrame, oversized: DataFrame, weight: Column, part_size: int
) -> DataFrame:
    """Add `part`, splitting oversized conversations with a range-partitioned running total that shuffles no text."""
    sort_key = F.struct(
        "conv_id", "no_turn", "turn", "speaker", F.xxhash64("text").alias("text_hash")
    )
    weighted = messages.select(
        "conv_id", sort_key.alias("place"), weight.alias("weight")
    )
    if oversized.isEmpty():
        return messages.withColumn("part", F.lit(0).cast("long"))

    to_split = join_aggregate(weighted, oversized, ["conv_id"], "left_semi").distinct()
    prefix_sums = with_preceding_sums(
        to_split, [F.col("place")], {"before": F.col("weight")}
    )
    offsets = prefix_sums.groupBy("conv_id").agg(F.min("before").alias("opening"))
    parts = join_aggregate(prefix_sums, offsets, ["conv_id"]).selectExpr(
        "place", f"(before - opening) DIV {part_size} AS part"
    )
    return messages.join(materialize(parts), sort_key == F.col("place"), "left").fillna(
        {"part": 0}
    )


def _with_participants(
    parts: DataFrame, messages: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Explode each part into one row per `participant` in its conversation.

    Only split conversations need a join, since their participants may not appear in every part.
    """
    part_speakers = F.filter(
        F.array_distinct("messages.speaker"), lambda speaker: speaker != SYSTEM
    )
    if oversized.isEmpty():
        return parts.withColumn("participant", F.explode_outer(part_speakers))

    speakers = messages.filter(F.col("speaker") != SYSTEM).select("conv_id", "speaker")
    speakers = materialize(
        join_aggregate(speakers, oversized, ["conv_id"], "left_semi").distinct()
    )
    participants = F.when(F.col("speaker").isNull(), part_speakers).otherwise(
        F.array("speaker")
    )
    return join_aggregate(parts, speakers, ["conv_id"], "left").withColumn(
        "participant", F.explode_outer(participants)
    )


def _render(message: Column, participant: Column, template: ChatTemplate) -> Column:
    is_assistant = F.coalesce(message["speaker"] == participant, F.lit(False))
    header = (
        F.when(is_assistant, template.assistant)
        .when(message["speaker"] == SYSTEM, template.system)
        .otherwise(
            F.format_string(
                template.user, F.coalesce(message["speaker"], F.lit(UNKNOWN_SPEAKER))
            )
        )
    )
    text = F.concat(header, message["text"], F.lit(template.end + template.separator))
    return F.struct(text.alias("text"), is_assistant.alias("own"))


def _loss_spans(rendered: Column, template: ChatTemplate) -> Column:
    """Compute the character spans of the assistant messages.

    Offsets are accumulated rather than searched for, so template markers inside a message can't shift the mask.
    """

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"]
        end = acc["offset"] + F.length(message["text"])
        span = F.struct(
            (start + len(template.assistant)).alias("start"),
            (end - len(template.separator)).alias("end"),
        )
        spans = F.when(message["own"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("offset"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<offset: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(rendered, initial, accumulate_spans, lambda acc: acc["spans"])

"""Chat formatting with perspective rotation: each participant in a conversation takes the assistant role once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.numbering import add_group_positions
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.folders import materialise

UNKNOWN_SPEAKER = "unknown"

# Sort key for a conversation's turns. It stays small for any text length because a distributed sort samples its keys.
_TURN_SORT_KEY = "struct(turn IS NULL AS unnumbered, turn, speaker, left(text, 64) AS start, xxhash64(text) AS rest)"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, a header line, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"

    def defused(self, text_expr: str) -> str:
        """Return SQL that escapes markers in ``text_expr`` by inserting a space, preventing message injection."""
        for marker in (self.opening, self.closing):
            text_expr = f"replace({text_expr}, {literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')})"
        return text_expr


def build_speaker_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = 512,
    context_turns: int = 8,
) -> DataFrame:
    """Build one training example per ``conv_id``, ``part`` and ``speaker``, from that speaker's perspective.

    In ``text``, the speaker's messages have the header ``assistant`` and other participants' messages have
    ``user name=<speaker>``. System messages have ``system``; the system does not count as a participant.
    ``loss_spans`` is the loss mask: the ``start`` and exclusive ``end``, in code points, of each assistant text
    including its closing marker. ``n_turns`` counts the messages and ``n_loss_chars`` the code points in the spans.
    Every participant turn contributes to the loss exactly once.

    A conversation of up to ``turns_per_part`` turns goes entirely into part 0, regardless of its turn numbers. Longer
    ones are split into parts of that many consecutive turns, each with one example per participant who speaks in it.
    Later parts are prefixed with the opening system message and the last ``context_turns`` turns of the previous
    part, which are excluded from the loss.

    Duplicate rows count once. Ties on turn number are broken by speaker and text prefix, and null turn numbers sort
    last. A null speaker becomes ``unknown``, null text becomes empty, and turns with a null conversation id form one
    conversation. Other columns are dropped, and empty input yields no rows.
    """
    turns = turns.select(
        *named(
            conv_id=identifier(conversation_column),
            turn=identifier(turn_column),
            speaker=f"coalesce(CAST({identifier(speaker_column)} AS STRING), {literal(UNKNOWN_SPEAKER)})",
            text=text_or_empty(text_column),
        )
    ).select("conv_id", "speaker", "text", *named(place=_TURN_SORT_KEY))
    parts = _split_into_parts(turns, template, turns_per_part, context_turns).groupBy(
        "conv_id", "part"
    )
    dialogues = parts.agg(
        *named(
            messages="sort_array(collect_set(struct(place, speaker, text, is_context)))"
        )
    )
    speakers_expr = (
        "array_distinct(filter(messages, message -> NOT message.is_context).speaker)"
    )
    participants_expr = (
        f"explode(array_remove({speakers_expr}, {literal(template.system_speaker)}))"
    )
    examples = dialogues.select("*", *named(speaker=participants_expr))
    rendered = examples.select(
        "conv_id", "part", "speaker", *named(messages=_render_messages(template))
    )
    return rendered.select(
        "*",
        *named(
            text="array_join(transform(messages, message -> concat(message.header, message.body, '\\n')), '')",
            loss_spans=_LOSS_SPANS,
            n_turns="CAST(size(messages) AS BIGINT)",
            n_loss_chars="aggregate(messages, 0L, (chars, one) -> chars + IF(one.own, length(one.body), 0))",
        ),
    ).drop("messages")


def _split_into_parts(
    turns: DataFrame, template: ChatTemplate, part_size: int, context_turns: int
) -> DataFrame:
    """Assign each turn a ``part``, adding a copy flagged ``is_context`` for each part that uses it as context."""

    def assign_part(df: DataFrame, part_expr: str, is_context: bool) -> DataFrame:
        return df.select(
            *turns.columns, *named(part=part_expr), lit(is_context).alias("is_context")
        )

    def join_on_conv_id(
        left: DataFrame, right: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        return skew_aware_join(
            left, right, ["conv_id"], how, spread_by=[spread_by], nulls_match=True
        )

    # Only conversations that may span multiple parts need their turns numbered.
    long_conv_ids = materialise(
        turns.groupBy("conv_id")
        .count()
        .filter(f"count > {part_size}")
        .select("conv_id")
    )
    short_df, long_df = (
        join_on_conv_id(turns, long_conv_ids, how, "place")
        for how in ("left_anti", "left_semi")
    )
    long_df = add_group_positions(long_df.distinct(), ["conv_id"], [col("place")])
    part_expr = f"position DIV {part_size}"

    overlap_turns = long_df.filter(
        f"position % {part_size} >= {part_size - context_turns}"
    )
    later_parts = long_df.filter(f"position > 0 AND position % {part_size} = 0").select(
        "conv_id", *named(part=part_expr)
    )
    system_prompts = long_df.filter(
        f"position = 0 AND speaker = {literal(template.system_speaker)}"
    )
    return (
        assign_part(short_df, "0L", is_context=False)
        .union(assign_part(long_df, part_expr, is_context=False))
        .union(assign_part(overlap_turns, f"{part_expr} + 1", is_context=True))
        .union(
            assign_part(
                join_on_conv_id(later_parts, system_prompts, "inner", "part"),
                "part",
                is_context=True,
            )
        )
    )


def _render_messages(template: ChatTemplate) -> str:
    speaker_name = template.defused(
        f"regexp_replace(message.speaker, {literal(r'(?U)\s+')}, '_')"
    )
    role = (
        "CASE message.speaker WHEN speaker THEN 'assistant'"
        f" WHEN {literal(template.system_speaker)} THEN 'system' ELSE concat('user name=', {speaker_name}) END"
    )
    header = f"concat({literal(template.opening)}, {role}, '\\n')"
    body = f"concat({template.defused('message.text')}, {literal(template.closing)})"
    fields = f"struct({header} AS header, {body} AS body, message.speaker = speaker AND NOT message.is_context AS own)"
    return f"transform(messages, message -> {fields})"


_LOSS_SPANS = """aggregate(
    messages,
    struct(0L AS at, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans),
    (so_far, message) -> struct(
        so_far.at + length(message.header) + length(message.body) + 1 AS at,
        IF(
            message.own,
            array_append(so_far.spans, struct(
                so_far.at + length(message.header) AS start,
                so_far.at + length(message.header) + length(message.body) AS end
            )),
            so_far.spans
        ) AS spans
    )
).spans"""

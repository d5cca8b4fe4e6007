"""Convert multi-speaker conversations into one training example per speaker.

Each example renders the conversation in ChatML from one participant's perspective. That speaker takes the assistant
role and the others become named users. Only assistant messages contribute to the training loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    greatest,
    length,
    lit,
    nullif,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    trim,
    url_encode,
    when,
)

from clickstrata.llm.batches import text_or_empty
from clickstrata.operators.running import (
    max_before,
    sum_before,
    with_running_aggregates,
)

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
PART_CHARACTERS = 2**18

# Each part after the first reserves 1/N of its character budget for overlap with the end of the previous part.
_TAIL_SIZE_DIVISOR = 8

_MESSAGE_OVERHEAD_CHARACTERS = len(f"{OPEN}user name=\n{CLOSE}\n")


def _escape_control_tokens(text: Column) -> Column:
    """Insert a space into anything resembling a control token, so content cannot end its message or inject another."""
    return regexp_replace(text, r"<\|(?=\w+\|>)", "< |")


def _size(turn: Column) -> Column:
    return (
        length(turn["content"]) + length(turn["speaker"]) + _MESSAGE_OVERHEAD_CHARACTERS
    )


def _split_conversations(
    turns: DataFrame, speaker_col: str, part_characters: int
) -> DataFrame:
    """Return ordered `turns` per `conv_id` and `part`. Running totals avoid collecting a long conversation in full."""
    speaker = coalesce(
        nullif(trim(text_or_empty(speaker_col)), lit("")), lit(UNKNOWN_SPEAKER)
    )
    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        speaker.alias("speaker"),
        _escape_control_tokens(text_or_empty()).alias("content"),
    )
    sort_cols = ["unnumbered", "turn", "speaker", "content"]
    turn_struct = struct(*sort_cols)
    size = _size(turn_struct)
    stride = part_characters - part_characters // _TAIL_SIZE_DIVISOR
    with_offsets = with_running_aggregates(
        normalized,
        ["conv_id"],
        sort_cols,
        before=sum_before(size),
        previous=max_before(turn_struct),
    )
    part = greatest(
        floor((col("before") - part_characters) / stride) + 1, lit(0)
    ).alias("part")
    deduplicated = with_offsets.filter(~turn_struct.eqNullSafe(col("previous")))
    return deduplicated.groupBy("conv_id", part).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )


def _take_last_turns(turns: Column, max_chars: int) -> Column:
    """Return the trailing turns that fit within `max_chars`, always including the last turn."""

    def accumulate(acc: Column, size: Column) -> Column:
        total = acc["total"] + size
        return struct(
            total.alias("total"),
            (acc["fitting"] + (total <= max_chars).cast("int")).alias("fitting"),
        )

    initial = struct(lit(0), lit(0)).cast("struct<total long, fitting int>")
    count = greatest(
        aggregate(reverse(transform(turns, _size)), initial, accumulate)["fitting"],
        lit(1),
    )
    return F.slice(turns, -count, count)


def _with_context_turns(
    parts: DataFrame,
    turns: DataFrame,
    system_speakers: Sequence[str],
    overlap_chars: int,
) -> DataFrame:
    """Add an `earlier` column with the conversation's leading system turns and the previous part's trailing turns."""
    is_system = transform("turns.speaker", lambda name: name.isin(*system_speakers))
    leading_turns = F.slice(
        "turns",
        1,
        (array_position(array_append(is_system, False), False) - 1).cast("int"),
    )
    system_prompt = max_before(when(col("part") == 0, leading_turns))
    overlap = max_before(
        struct("part", _take_last_turns(col("turns"), overlap_chars).alias("turns"))
    )
    with_context = with_running_aggregates(
        parts,
        ["conv_id"],
        ["part"],
        sample_from=turns,
        opening=system_prompt,
        tail=overlap,
    )
    return with_context.withColumn(
        "earlier", coalesce(array_union("opening", "tail.turns"), array())
    )


def _render_header(message: Column) -> Column:
    name = concat(lit("name="), url_encode(message["name"]))
    return concat(lit(OPEN), concat_ws(" ", message["role"], name), lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message["content"], lit(f"{CLOSE}\n"))


def _loss_spans(messages: Column, offset: Column) -> Column:
    def accumulate(acc: Column, message: Column) -> Column:
        start = acc["done"] + length(_render_header(message))
        end = start + length(message["content"]) + len(CLOSE)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + 1).alias("done"), spans.alias("spans"))

    initial = struct(offset, array()).cast(
        "struct<done long, spans array<struct<start long, end long>>>"
    )
    return aggregate(messages, initial, accumulate)["spans"]


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    part_characters: int = PART_CHARACTERS,
) -> DataFrame:
    """Render each conversation once per participant, given `conv_id`, `turn`, `text` and `speaker_col` columns.

    Returns `conv_id`, `part`, `perspective`, `context` and `messages` (role, name, content), both rendered into `text`,
    and `loss_spans`: the code point ranges of the assistant's `messages`, including closing tokens. `packing.pack`
    converts these to token masks. Speakers in `system_speakers` keep the system role and get no perspective.

    To bound row size, conversations are split at message boundaries into parts of about `part_characters`; messages
    are never truncated or dropped. A part is rendered only for participants who speak in it, since it would have no
    loss spans for anyone else. A part with only system messages is rendered once, with a null perspective.

    `context` is excluded from the loss and is empty in the first part. In later parts it holds the conversation's
    leading system messages, then overlap from the previous part: 1/8 of `part_characters`, and at least one message.

    Duplicate rows are removed. Ties on turn number are broken by speaker, then text, and null turn numbers sort last.
    Null text is treated as empty, null or blank speakers become "unknown", and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """

    def to_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("perspective")
        is_system = turn["speaker"].isin(*system_speakers)
        role = (
            when(is_system, "system").when(is_assistant, "assistant").otherwise("user")
        )
        name = when(role == "user", turn["speaker"])
        return struct(
            role.alias("role"), name.alias("name"), turn["content"].alias("content")
        )

    participants = F.filter(
        array_distinct("turns.speaker"), lambda name: ~name.isin(*system_speakers)
    )
    parts = _split_conversations(turns, speaker_col, part_characters)
    with_context = _with_context_turns(
        parts, turns, system_speakers, part_characters // _TAIL_SIZE_DIVISOR
    )
    exploded = with_context.withColumn("perspective", explode_outer(participants))
    context = transform("earlier", to_message)
    messages = transform("turns", to_message)
    examples = exploded.select(
        "conv_id",
        "part",
        "perspective",
        context.alias("context"),
        messages.alias("messages"),
    )
    prompt, body = (
        array_join(transform(name, _render_message), "")
        for name in ("context", "messages")
    )
    spans = _loss_spans(col("messages"), length(prompt))
    return examples.withColumns({"text": concat(prompt, body), "loss_spans": spans})

"""Chat formatting: build one training example per assistant turn, with prior turns as context.

A conversation is serialized as ``<s>`` and then, for each turn, ``<|role|>``, a newline, the text,
``</s>`` and a newline. Control tokens inside roles and texts are escaped with a backslash after
their first character, so content cannot open or close a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from fieldlens.functions.arrays import bind_once
from fieldlens.llm.frames import null_to_empty
from fieldlens.operators.joins import lookup_join
from fieldlens.sources.scratch import materialize

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# Maps the first character of each control token to a regex for the rest. Instruction and system
# markers from other chat templates are included because their tokenizers treat them as special.
_CONTROL_PATTERNS = {"<": r"\||/?s>|/?SYS>>", "|": ">", "[": r"/?INST\]"}
# Already escaped tokens get an extra backslash, which makes escaping reversible.
_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(prefix)}(?=\\*+(?:{suffix}))"
    for prefix, suffix in _CONTROL_PATTERNS.items()
)


def escape(text: Column | str) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, f"({_ESCAPE_PATTERN})", r"$1\\")


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape` to recover the original text."""
    return regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def build_reply_examples(
    turns_df: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 128,
) -> DataFrame:
    """Build one training example per ``target_role`` turn, with all earlier turns as context.

    Returns ``conv_id``, ``n_turns`` (in the example), the formatted ``text``, and the loss mask as
    the zero-based code point range [``loss_start``, ``loss_end``). The mask covers only the reply
    text, excluding the end marker that immediately follows. ``is_whole`` is true if the example
    contains the entire conversation. With ``keep_unanswered``, a conversation that does not end in
    a reply gets an extra example with an empty mask, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. A null role or
    text is treated as empty, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped, as are all other columns.

    Only turns are shuffled, never examples. A task holds one copy of a conversation, which is the
    size of its last example. Output grows quadratically with conversation length, so conversations
    with more than ``turns_per_part`` turns are split across tasks, numbered by ``part``. For all
    other conversations ``part`` is null.
    """
    turn_struct = struct(
        col(turn).isNull().alias("unplaced"),
        col(turn).alias("turn"),
        null_to_empty(role).alias("role"),
        null_to_empty(text).alias("text"),
    )
    df = turns_df.select(col(conv_id).alias("id"), turn_struct.alias("said")).dropna(
        subset="id"
    )
    grouped = _explode_parts(df, turns_per_part).groupBy("id", "part")
    grouped = grouped.agg(sort_array(collect_list("said")).alias("turns"))

    def get_example_end(message: Column, index: Column) -> Column:
        is_target = message["role"] == target_role
        keep_last_turn = lit(keep_unanswered) & (index == size("turns") - 1)
        loss_chars = when(is_target, length(escape(message["text"]))).otherwise(0)
        example_end = struct(
            (index + 1).alias("n_turns"), loss_chars.alias("loss_chars")
        )
        in_part = isnull("part") | (col("part") == floor(index / turns_per_part))
        return when((is_target | keep_last_turn) & in_part, example_end)

    formatted_df = grouped.select(
        "id",
        "part",
        transform("turns", _format_turn).alias("written"),
        array_compact(transform("turns", get_example_end)).alias("endings"),
    )
    context = array_join(F.slice("written", 1, col("n_turns")), "")
    examples_df = formatted_df.select("id", "part", "written", inline("endings"))
    examples_df = examples_df.withColumn("text", concat(lit(BEGIN), context))
    loss_end = length("text") - len(TURN_END)
    return examples_df.select(
        col("id").alias(conv_id),
        "n_turns",
        "text",
        (loss_end - col("loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == size("written")).alias("is_whole"),
        "part",
    )


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn_text: Column) -> Column:
        return bind_once(
            split(substr(turn_text, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2),
            lambda pair: struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    body = substr(formatted_text, lit(len(BEGIN) + 1))
    return transform(array_remove(split(body, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_text() -> Column:
    """Return the unescaped text under the loss mask of a :func:`build_reply_examples` row."""
    start = col("loss_start")
    return unescape(substring("text", start + 1, col("loss_end") - start))


def _explode_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Replicate each turn once per ``part`` of its conversation."""
    long_convs_df = df.groupBy("id").count().filter(col("count") > turns_per_part)
    last_part = floor((col("count") - 1) / turns_per_part).cast("int")
    joined_df = lookup_join(df, materialize(long_convs_df), "id", row_id="said")
    return joined_df.withColumn("part", explode_outer(sequence(lit(0), last_part)))


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return concat(lit(ROLE_OPEN), role, lit(ROLE_CLOSE), text, lit(TURN_END))

"""Build chat training examples from multi-party dialogues, one per participant's perspective.

In each perspective, the participant takes the assistant role and the others become named users.
The loss covers only the content and end token of the participant's own turns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from cellgauge.llm.staging import staged
from cellgauge.operators.joins import null_safe_join
from cellgauge.operators.ordering import running_total

# ChatML control tokens.
START = "<|im_start|>"
END = "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLE_KEYS = ["conv_id", "perspective", "part"]
_TURN_OVERHEAD_CHARS = len(f"{START}user name=\n{END}\n")


def render_perspectives(
    conversations: DataFrame, speaker_col: str = "role", part_chars: int = 1_000_000
) -> DataFrame:
    """Render each conversation once per participant, as ChatML with a loss mask.

    Reads ``conv_id``, a numeric ``turn``, ``text`` and ``speaker_col``; other columns are ignored.
    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, which
    holds the ``start`` and exclusive ``end`` of each span to train on, in code points.
    Conversations longer than ``part_chars`` are split at turn boundaries into parts numbered
    upwards from 0, so no row or task has to hold them in full. No turn is truncated or dropped.

    The ``system`` speaker keeps its role and has no perspective, so a system-only conversation
    produces no rows. A null or blank speaker becomes ``unknown``, and null text is treated as
    empty. Null turn numbers sort last, and ties are broken by speaker and text. Rows are
    deduplicated, and those with a null ``conv_id`` form one conversation. Control tokens in the
    input are escaped.
    """
    turns = render_turns(conversations, speaker_col, part_chars)
    sorted_turns = sort_array(collect_list(struct("start", "text")))
    return turns.groupBy(*_EXAMPLE_KEYS).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["text"], "").alias("text"),
        sort_array(collect_list("loss_span")).alias("loss_spans"),
    )


def render_turns(
    conversations: DataFrame, speaker_col: str = "role", part_chars: int = 1_000_000
) -> DataFrame:
    """Render like :func:`render_perspectives`, but return one row per turn and perspective.

    Each row has the turn's ``speaker``, its ``role`` in that perspective, the rendered ``text``,
    its ``start`` offset within the part, and a ``loss_span`` that is null for non-assistant turns.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be at least 1")
    speaker_name = trim(
        regexp_replace(
            _escape_control_tokens(conversations[speaker_col].cast("string")),
            r"\s+",
            " ",
        )
    )
    turn_struct = struct(
        coalesce(col("turn").cast("double"), lit(float("inf"))).alias("place"),
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(_escape_control_tokens(col("text")), lit("")).alias("content"),
    )
    turns = staged(
        conversations.select("conv_id", turn_struct.alias("said")).distinct(), "turns"
    )

    speaker = col("said.speaker")
    content = col("said.content")
    turn_size = (length(speaker) + length(content) + _TURN_OVERHEAD_CHARS).cast(
        "bigint"
    )
    part = floor((col("running_total") - turn_size) / part_chars)
    turns_with_part = running_total(turns, ["conv_id"], "said", turn_size).withColumn(
        "part", part
    )
    speaker_sizes = turns.groupBy("conv_id", speaker.alias("perspective")).agg(
        F.sum(turn_size).alias("size")
    )

    is_assistant = speaker == col("perspective")
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    role_label = when(role == "user", concat(lit("user name="), speaker)).otherwise(
        role
    )
    header = concat(lit(START), role_label, lit("\n"))
    text = concat(header, content, lit(f"{END}\n"))
    example_window = Window.partitionBy(*_EXAMPLE_KEYS).orderBy("running_total")
    example_turns = null_safe_join(
        turns_with_part,
        _build_example_keys(speaker_sizes, part_chars),
        ["conv_id", "part"],
    )
    example_turns = example_turns.withColumn("text", text).withColumn(
        "stop", F.sum(length("text")).over(example_window)
    )
    start = col("stop") - length("text")
    span = struct(
        (start + length(header)).alias("start"), (col("stop") - 1).alias("end")
    )
    return example_turns.select(
        *_EXAMPLE_KEYS,
        "said.turn",
        "said.speaker",
        role.alias("role"),
        "text",
        start.alias("start"),
        when(is_assistant, span).alias("loss_span"),
    )


def _build_example_keys(speaker_sizes: DataFrame, part_chars: int) -> DataFrame:
    """Return one row per participant and part, to spread a long conversation's join over tasks."""
    last_part = floor(F.sum("size") / part_chars).alias("last")
    participants = speaker_sizes.filter(col("perspective") != SYSTEM)
    return null_safe_join(
        participants, speaker_sizes.groupBy("conv_id").agg(last_part), ["conv_id"]
    ).select("conv_id", "perspective", explode(sequence(lit(0), "last")).alias("part"))


def _escape_control_tokens(text: Column) -> Column:
    """Escape control tokens to prevent turn injection through message text or speaker names."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")

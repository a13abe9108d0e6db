"""Format conversations for supervised fine-tuning, with a loss flag for each segment.

A ``ChatTemplate`` declares the control strings around a turn, the roles whose text is
trained on, and which role may follow which. A conversation becomes a list of text segments
with a loss flag each; joined, they are the formatted text. Everything is built from Spark's
own functions.

Control strings start with ``<|`` and end with ``|>``. Inside texts and roles, a backslash is
put between the two characters of each such pair, after any backslashes already there, so no
text can pass for a control string and removing one backslash restores it exactly.

The turn order is checked by a finite-state machine whose state is the last role. Conversations
that break it are formatted all the same and marked by ``valid`` and ``first_bad_turn`` (the
turn's place, from 1). Turns are ordered by ``turn`` (null first), then role and text; repeated
rows are repeated turns; null texts and roles are empty; a null conversation id is an id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, trained roles and allowed turn order of a chat format.

    ``follows`` names for each state the roles that may come next; the start state is "".
    """

    open_turn: str = "<|turn|>"
    close_role: str = "<|text|>"
    close_turn: str = "<|end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside each pair of control characters."""
    opened = F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.regexp_replace(opened, r"\|(\\*)>", r"|$1\\>")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    closed = F.regexp_replace(text, r"\|(\\*)\\>", r"|$1>")
    return F.regexp_replace(closed, r"<(\\*)\\\|", r"<$1|")


def _first_bad_turn(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the turns; null if every turn is allowed."""
    allowed = F.array(*[F.array(F.lit(a), F.lit(b)) for a, bs in template.follows.items() for b in bs])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("bad"))

    def step(machine: Column, turn: Column) -> Column:
        place = machine["place"] + 1
        fits = F.array_contains(allowed, F.array(machine["state"], turn["role"]))
        return F.struct(
            turn["role"].alias("state"),
            place.alias("place"),
            F.coalesce(machine["bad"], F.when(~fits, place)).alias("bad"),
        )

    return F.reduce(turns, start, step, lambda machine: machine["bad"])


def _segments(turn: Column, template: ChatTemplate) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    head = F.concat(F.lit(template.open_turn), escape(turn["role"]), F.lit(template.close_role))
    trained = turn["role"].isin(*template.trained_roles)
    no = F.lit(False)
    return F.array(
        segment(head, no), segment(escape(turn["text"]), trained), segment(F.lit(template.close_turn), no)
    )


def format_conversations(rows: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its segments and its turn order.

    Returns conv_id, segments (text and loss flag), valid and first_bad_turn.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = gathered.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).cast(_SEGMENTS).alias("segments"),
        _first_bad_turn(F.col("turns"), template).alias("first_bad_turn"),
    )
    return formatted.withColumn("valid", F.col("first_bad_turn").isNull())


def formatted_text(segments: Column) -> Column:
    """The text that a model is given: all segments joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.split(formatted, F.lit("\\Q" + template.close_turn + "\\E"))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)  # nothing follows the last turn
    opened, closed = len(template.open_turn), len(template.close_role)

    def turn(part: Column) -> Column:
        role_end = F.instr(part, template.close_role)
        return F.struct(
            unescape(F.substring(part, F.lit(opened + 1), role_end - opened - 1)).alias("role"),
            unescape(F.substring(part, role_end + closed, F.length(part))).alias("text"),
        )

    return F.transform(turns, turn)


def conversation_digests(rows: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format conversations, read them back from the output, and digest what was read.

    Returns conv_id, n_turns, turns_sha256 (each turn's role and text, each ended by a line
    break), loss_chars and loss_sha256 (the trained text), formatted_chars, and the turn-order
    verdict.
    """
    texts = format_conversations(rows, template).select(
        "conv_id",
        formatted_text(F.col("segments")).alias("formatted"),
        trained_text(F.col("segments")).alias("trained"),
        "valid",
        "first_bad_turn",
    )
    read = texts.withColumn("turns", read_turns(F.col("formatted"), template))
    line = F.lit("\n")
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )

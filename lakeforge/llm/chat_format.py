"""Write conversations as marked-up training text with a loss mask, and read them back.

A run of turns by one role becomes one block::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Control strings inside texts are escaped (a backslash is doubled and ``<|``
becomes ``<\\|``), so the text never holds a mark that the template did not
write, and reading it back gives the turns unchanged. Only SQL expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_nl|>"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """Columns ``conv_id``, ``segments``, one row per conversation of ``conv_id``, ``turn``, ``role``, ``text``.

    ``segments`` is an array of ``text`` and ``trained``; joined in order, the
    texts are the formatted conversation, and ``trained`` marks what the loss
    counts: the texts of ``trained_role`` without any marks. Turns are ordered
    by ``turn``, then role and text; turns without a number come first. Null
    roles and texts are empty, and rows without a ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opening = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    runs = talks.select("conv_id", "turns", opening.alias("opening")).select(
        "conv_id",
        F.transform("opening", lambda at, k: F.slice("turns", at, F.coalesce(F.get("opening", k + 1), F.size("turns") + 1) - at)).alias("runs"),
    )
    return runs.select("conv_id", F.flatten(F.transform("runs", lambda run: _block(run, trained_role))).alias("segments"))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _block(run: Column, trained_role: str) -> Column:
    """The segments of one role's adjacent turns."""
    role = F.get(run, F.lit(0))["role"]
    head = F.concat(F.lit(START), F.replace(_escaped(role), F.lit("\n"), F.lit(LINE_END)), F.lit("\n"))
    texts = F.transform(run, lambda t, i: F.array(
        _segment(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)),
        _segment(_escaped(t["text"]), t["role"] == trained_role),
    ))
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END + "\n"), F.lit(False))))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: _plain(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role``, ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)  # nothing stands before the first mark

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring_index(F.substr(block, F.length(role) + 2), END, 1)
        name = _plain(F.replace(role, F.lit(LINE_END), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda t: F.struct(name.alias("role"), _plain(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what its formatted text and loss mask say.

    Columns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text
    and line end for each turn), ``loss_chars``, ``loss_sha256``, ``formatted_chars``.
    """
    chats = format_conversations(turns).select("conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    read = chats.select("conv_id", "formatted", "trained", read_turns(F.col("formatted")).alias("turns"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Chat formatting with one training example per assistant turn.

A conversation is formatted once, turn by turn.  Every assistant turn is an
example of its own: its context is all formatted text before it, and only its
reply is trainable.  Examples are stored as places in the shared text, so a
conversation of a thousand turns isn't stored a thousand times; readers spell
them out one at a time, and :func:`render_examples` gives them as whole strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import text_or_empty

TURN_END = "<|end|>"

#: What follows the first character of a control string: this template's marks
#: (<|...|>) and those of common others (<s>, </s>, [INST], [/INST], <<SYS>>).
CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escape_controls(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.

    Control strings that have backslashes there already get one more, so taking
    one away always gives the text back.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2")


def unescape_controls(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL_REST, r"\1\2", text)


def format_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text",
                 target_role: str = "assistant") -> DataFrame:
    """Every turn formatted, with its place in its conversation's text.

    Returns ``conv_id, position, formatted, start, loss_start, loss_end``.  The
    formatted turns of a conversation, joined by position, are its text, and
    ``start`` is a turn's first character in it.  A turn of ``target_role`` is an
    example: characters before ``start`` are its context, those from
    ``loss_start`` to ``loss_end`` (excluded) are trainable; both are null
    elsewhere.  Rows follow ``turn``, nulls first; rows that share a turn follow
    role and text.  Null roles and texts count as empty, rows with a null id form
    one conversation, other columns are not carried.
    """
    rows = conversations.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mark = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>"))
    target = F.col("role") == target_role
    return (rows.withColumn("mark", mark)
            .withColumn("formatted", F.concat("mark", escape_controls(F.col("text")), F.lit(TURN_END)))
            .withColumn("position", F.row_number().over(order) - 1)
            .withColumn("end", F.sum(F.length("formatted")).over(so_far))
            .withColumn("start", F.col("end") - F.length("formatted"))
            .select("conv_id", "position", "formatted", "start",
                    F.when(target, F.col("start") + F.length("mark")).alias("loss_start"),
                    F.when(target, F.col("end") - len(TURN_END)).alias("loss_end")))


def _read_examples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Every turn in order; a trainable one with its example: all text up to its own end.

    Yields ``conv_id, position, formatted, example, loss_start, loss_end``, the last
    three null for turns that are only context.
    """
    current, text = None, ""  # the conversation's id in a tuple, as it may be null
    for batch in batches:
        for conv_id, position, formatted, loss_start, loss_end in batch.itertuples(index=False):
            if current != (conv_id,):
                current, text = (conv_id,), ""
            text += formatted
            if pd.isna(loss_start):
                yield conv_id, position, formatted, None, None, None
            else:
                yield conv_id, position, formatted, text, int(loss_start), int(loss_end)


def _map_in_order(turns: DataFrame, run: Callable, columns: str) -> DataFrame:
    """Apply ``run`` to the turns as they follow each other, whole conversations at a time."""
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select(F.col("conv_id").cast("string"), "position", "formatted", "loss_start", "loss_end")
            .mapInPandas(run, f"conv_id string, {columns}")
            .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)))


def render_examples(turns: DataFrame, batch_chars: int = 1 << 22) -> DataFrame:
    """Whole strings: ``conv_id, position, context, reply`` per assistant turn.

    The output repeats every turn in all later examples of its conversation, so
    its size grows with the square of a conversation's length.  Examples leave a
    task as soon as they hold ``batch_chars`` characters.
    """
    names = ["conv_id", "position", "context", "reply"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, chars = [], 0
        for conv_id, position, formatted, example, _, _ in _read_examples(batches):
            if example is None:
                continue
            done.append((conv_id, position, example[:len(example) - len(formatted)], formatted))
            chars += len(example)
            if chars >= batch_chars:
                yield pd.DataFrame(done, columns=names)
                done, chars = [], 0
        yield pd.DataFrame(done, columns=names)

    return _map_in_order(turns, run, "position int, context string, reply string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns and their examples back and digest each conversation.

    ``turns_sha256`` covers role, newline, text, newline per turn, ``loss_sha256``
    what the loss mask of every example leaves trainable, with nothing between.
    Examples are spelled out one at a time, so a task holds one conversation's text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []

        def row() -> tuple:
            every, loss, n_turns, loss_chars, chars = state
            return current[0], n_turns, every.hexdigest(), loss_chars, loss.hexdigest(), chars

        for conv_id, _, formatted, example, loss_start, loss_end in _read_examples(batches):
            if current != (conv_id,):
                if current is not None:
                    done.append(row())
                current, state = (conv_id,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                if len(done) == 1000:
                    yield pd.DataFrame(done, columns=names)
                    done = []
            role, _, body = formatted[2:].partition("|>")
            text = unescape_controls(body.removesuffix(TURN_END))
            state[0].update(f"{unquote_plus(role)}\n{text}\n".encode())
            state[2] += 1
            if example is not None:
                trained = unescape_controls(example[loss_start:loss_end])
                state[1].update(trained.encode())
                state[3] += len(trained)
            state[4] += len(formatted)
        if current is not None:
            done.append(row())
        yield pd.DataFrame(done, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return _map_in_order(turns, run, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
                                     " formatted_chars long")

"""Chat template whose text can be read back exactly.

A turn is written as::

    ### role:
    text</turn>

Where a text holds ``### `` or ``</turn>`` itself, a backslash goes before it.
Backslashes that already stand there, or at the end of the text, are doubled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finspark.session import ship_package

HEAD, CLOSE, TRAINED_ROLE = "### ", "</turn>", "assistant"
_CONFLICT = re.compile(rf"(?<!\\)(\\*+)({HEAD}|{CLOSE}|\Z)")
_END = re.compile(rf"(?<!\\)(?:\\\\)*+{CLOSE}\n")


def escape(text: str) -> str:
    return _CONFLICT.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return _CONFLICT.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn; raises ``ValueError`` on anything else."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find(":\n", at)
        end = _END.search(formatted, line + 2) if line >= 0 and formatted.startswith(HEAD, at) else None
        if end is None:
            raise ValueError(f"no turn at character {at}")
        role = formatted[at + len(HEAD):line]
        turns.append((role.replace("%0A", "\n").replace("%25", "%"),
                      unescape(formatted[line + 2:end.end() - len(CLOSE) - 1])))
        at = end.end()
    return turns


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends.

    Control strings in the text are always escaped, so no text can pose as
    another turn.  The parser must return the turn unchanged.
    """
    role, text = role or "", text or ""
    head, body = HEAD + role.replace("%", "%25").replace("\n", "%0A") + ":\n", escape(text)
    formatted = f"{head}{body}{CLOSE}\n"
    if parse_turns(formatted) != [(role, text)]:
        raise ValueError(f"a turn of {len(text)} characters can't be written so that it reads back the same")
    return formatted, len(head), len(head) + len(body)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Write every turn in the template: ``conv_id, place, formatted, loss_start, loss_end``.

    A conversation's text is its ``formatted`` pieces in the order of
    ``place``.  The training loss covers characters ``loss_start`` up to
    ``loss_end`` of a piece; both are null for roles other than the assistant.
    Null roles and texts count as empty.  Turns with the same number are ordered
    by role and text, turns without a number come first, and repeated rows are
    repeated turns.
    """
    ship_package(turns.sparkSession)

    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, t) for r, t in zip(roles, texts)],
                            columns=["formatted", "loss_start", "loss_end"])

    def span(name: str) -> Column:
        return F.when(F.col(role_col) == TRAINED_ROLE, F.col(f"piece.{name}")).alias(name)

    order = Window.partitionBy(conv_col).orderBy(turn_col, role_col, text_col)
    return (turns.select(F.col(conv_col).alias(conv_col), role_col, text_col, F.row_number().over(order).alias("place"))
            .withColumn("piece", render(role_col, text_col))
            .select(F.col(conv_col).alias("conv_id"), "place", "piece.formatted", span("loss_start"), span("loss_end")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return digests of what they say.

    One row per conversation: ``conv_id, n_turns, turns_sha256`` (role, line
    feed, text, line feed of each turn), ``loss_chars, loss_sha256`` (all text
    under the loss) and ``formatted_chars``.  Turns are streamed in order, so a
    conversation of any length takes no more memory than one batch.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    done += [now] if now else []
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                now["formatted_chars"] += len(row["formatted"])
                for role, text in parse_turns(row["formatted"]):
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    trained = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
                    now["loss_chars"] += len(trained)
                    now["loss_sha256"].update(trained.encode())
            yield table(done)
        yield table([now] if now else [])

    def table(rows: list[dict]) -> pa.RecordBatch:
        plain = [{k: v.hexdigest() if hasattr(v, "hexdigest") else v for k, v in r.items()} for r in rows]
        return pa.RecordBatch.from_pylist(plain, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))

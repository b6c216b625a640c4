r"""Formatting conversations as training text.

A finite-state machine over roles checks the order of turns. A template turns
each turn into segments, each with a flag that says whether training counts its
loss. Control strings of the template inside a text get a backslash after their
first character (``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``),
so that no text can end its turn, and reading back restores it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which roles may follow a state; a state is the role of the turn before.
TURN_ORDER = {
    "start": frozenset({"system", "user"}),
    "system": frozenset({"user"}),
    "user": frozenset({"assistant"}),
    "assistant": frozenset({"user"}),
}


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``open``, the role, ``middle``, the text, ``close``.

    ``trained`` names the roles whose texts count for the loss. ``reserved``
    lists further control strings of the model that texts must not hold. A
    control string's first character may not occur again in any control string.
    """

    open: str = "<s>"
    middle: str = "[INST]"
    close: str = "</s>"
    trained: frozenset[str] = frozenset({"assistant"})
    reserved: tuple[str, ...] = ("[/INST]",)
    _escape: re.Pattern[str] = field(init=False, repr=False, compare=False)
    _restore: re.Pattern[str] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        controls = (self.open, self.middle, self.close, *self.reserved)
        firsts = {c[0] for c in controls}
        if any(len(c) < 2 or firsts & set(c[1:]) or "\\" in c for c in controls):
            raise ValueError("control strings overlap")
        marked = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in controls)
        object.__setattr__(self, "_escape", re.compile(f"({marked})"))
        object.__setattr__(self, "_restore", re.compile(rf"({marked})\\"))

    def escape(self, text: str) -> str:
        return self._escape.sub(r"\1\\", text)

    def restore(self, text: str) -> str:
        return self._restore.sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn with their loss flags."""
        before = f"{self.open}{self.escape(role)}{self.middle}"
        return [(before, False), (self.escape(text), role in self.trained), (self.close, False)]

    def turn(self, written: str) -> tuple[str, str]:
        """Role and text of one written turn."""
        role, text = written.removeprefix(self.open).removesuffix(self.close).split(self.middle, 1)
        return self.restore(role), self.restore(text)


SEGMENT = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
FORMATTED = "conv_id bigint, turn_no bigint, in_order boolean, segments array<struct<text: string, loss: boolean>>"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, in_order boolean"
)


def format_conversations(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per turn, in the order of the conversation.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. The result has ``conv_id``, ``turn_no`` (from 0),
    ``in_order`` (whether the turn may follow the one before) and ``segments``.
    Turns go by ``turn``, nulls first, ties by role and text. Null roles and
    texts count as empty. Rows without ``conv_id`` make one conversation.
    Repeated rows stay, and break the order. A conversation is read turn by
    turn, so its length needs no memory.
    """
    template = template or Template()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = ()
        state, number = "start", 0
        for batch in batches:
            numbers, orders, segments = [], [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if conv != current:
                    current, state, number = conv, "start", 0
                orders.append(role in TURN_ORDER.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                numbers.append(number)
                state, number = role, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(numbers, pa.int64()), pa.array(orders, pa.bool_()), pa.array(segments, pa.list_(SEGMENT))],
                ["conv_id", "turn_no", "in_order", "segments"],
            )

    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Read formatted conversations back; one row per conversation.

    Gives the number of turns, SHA-256 digests and lengths of all turns and of
    the text under the loss mask, the formatted length, and whether every turn
    is in order.
    """
    template = template or Template()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        current: object = ()
        row: dict = {}
        turns, losses = hashlib.sha256(), hashlib.sha256()

        def closed() -> dict:
            return row | {"turns_sha256": turns.hexdigest(), "loss_sha256": losses.hexdigest()}

        for batch in batches:
            done = []
            for conv, in_order, segments in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if conv != current:
                    if row:
                        done.append(closed())
                    current, turns, losses = conv, hashlib.sha256(), hashlib.sha256()
                    row = {"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
                written = "".join(s["text"] for s in segments)
                role, text = template.turn(written)
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                trained = template.restore("".join(s["text"] for s in segments if s["loss"]))
                losses.update(trained.encode("utf-8", "surrogatepass"))
                row["n_turns"] += 1
                row["loss_chars"] += len(trained)
                row["formatted_chars"] += len(written)
                row["in_order"] &= in_order
            if done:
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in done])
        if row:
            yield pa.RecordBatch.from_pylist([{n: closed()[n] for n in names}])

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    return dealt.select("conv_id", "in_order", "segments").mapInArrow(run, DIGESTS)

"""Repairing the order of turns in conversations by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in turn,
or nothing at all. Its roles' initials spell ``(s?(ua)+)?``. Blank and repeated
turns must go; any other turn may stay, go or change its role, and empty turns
may be put in anywhere.

The turns are aligned with the alternating string of each length that can still
be cheapest, shortest difference first, by the table of Wagner and Fischer. The
best cost so far bounds how far an alignment may leave the diagonal (Ukkonen's
band). Of equally cheap edits, those whose initials sort first win.

Long conversations are aligned in pieces, between every pair of roles that can
stand at their ends, and the pieces are joined as the costs demand. So the work
grows with the number of turns, not with its square.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.work import WORD_PATTERN, stored

REROLE, DELETE, INSERT = 3, 4, 3
#: What an unfinished text costs that stays.
UNFINISHED = 3
#: Turns aligned at a time.
PIECE = 16
#: The initials that may follow the turn before; an empty string stands for the start.
FOLLOWS = {"": "us", "s": "u", "u": "a", "a": "u"}
#: A turn that must go. Other turns are written by their role's initial, in upper case if their text is unfinished.
DOOMED = "-"
NEVER = 1 << 40


def _match(turn: str, wanted: str) -> int:
    """The cost of making ``turn`` the turn that the target has here."""
    if turn == DOOMED:
        return NEVER
    cost = 0 if turn.lower() == wanted else REROLE if wanted != "s" else NEVER
    return cost + (UNFINISHED if turn.isupper() else 0)


def align(turns: str, target: str, limit: int, closes: bool) -> tuple[int, str] | None:
    """The cheapest edits of ``turns`` into ``target``: their cost and initials, or None beyond ``limit``.

    Unless it ``closes`` the conversation, a piece has no insertions after its last turn;
    they belong to the next one.
    """
    n, m = len(turns), len(target)
    spare = (limit // INSERT - abs(m - n)) // 2
    if spare < 0:
        return None
    low, high = min(0, m - n) - spare, max(0, m - n) + spare
    # rest[i][j] is the cost of making turns[i:] into target[j:].
    rest = [[NEVER] * (m + 2) for _ in range(n + 1)]
    rest[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i < n:
                rest[i][j] = min(rest[i + 1][j] + DELETE, rest[i + 1][j + 1] + _match(turns[i], target[j]) if j < m else NEVER)
            if j < m and target[j] != "s" and (i < n or closes):
                rest[i][j] = min(rest[i][j], rest[i][j + 1] + INSERT)
    if rest[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        if i < n and rest[i][j] == rest[i + 1][j] + DELETE:
            edit, i = "D", i + 1
        elif j < m and target[j] != "s" and (i < n or closes) and rest[i][j] == rest[i][j + 1] + INSERT:
            edit, j = "I", j + 1
        else:
            edit, i, j = "K" if turns[i].lower() == target[j] else "R", i + 1, j + 1
        audit.append(edit)
    return rest[0][0], "".join(audit)


def targets(before: str, after: str, length: int) -> list[str]:
    """The strings of this length that may follow ``before`` and end with ``after``."""
    if not length:
        return [""] if before == after else []
    spelled = [(first + ("au" if first == "u" else "ua") * length)[:length] for first in FOLLOWS[before]]
    return [target for target in spelled if target[-1] == after]


@lru_cache(maxsize=1 << 16)
def cheapest(turns: str, before: str, after: str, closes: bool) -> tuple[int, str] | None:
    """The cheapest edits of a piece that lead from the role ``before`` it to its last role ``after``."""
    # Deleting all turns and inserting two reaches every end that doesn't need a system turn.
    best = (len(turns) * DELETE + 2 * INSERT, "~")
    for apart in itertools.count():
        if apart * INSERT > best[0]:
            return best if best[1] != "~" else None
        for length in {len(turns) - apart, len(turns) + apart}:
            for target in targets(before, after, length) if length >= 0 else ():
                best = min(best, align(turns, target, best[0], closes) or best)


def repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation.

    Edits of a piece all use the same turns up, so none starts another, and what
    follows can't change their order. Ranks stand for the order of whole histories.
    """
    reached: dict[str, tuple] = {"": (0, 0, "", None)}
    for at in range(0, max(1, len(turns)), PIECE):
        closes, found = at + PIECE >= len(turns), {}
        for after in ("", "a") if closes else FOLLOWS:
            options = []
            for before, (cost, rank, *_) in reached.items():
                if edits := cheapest(turns[at : at + PIECE], before, after, closes):
                    options.append((cost + edits[0], rank, edits[1], before))
            if options:
                found[after] = min(options)
        order = sorted(found, key=lambda role: found[role][1:3])
        reached = {role: (found[role][0], order.index(role), found[role][2], reached[found[role][3]]) for role in found}
    state = min(reached.values(), key=lambda found: found[:2])
    cost, pieces = state[0], []
    while state:
        pieces.append(state[2])
        state = state[3]
    return cost, "".join(reversed(pieces))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of edits per conversation from its turns' letters, which come in order."""

    def row(conv: int, turns: str) -> tuple:
        cost, audit = repair(turns)
        first = len(audit) - len(audit.lstrip("D"))
        return conv, cost, audit, audit[first : first + 1] == "K" and turns[first].lower() == "s"

    current, held = None, []
    for batch in batches:
        done = []
        for conv, letter in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if conv != current and held:
                done.append(row(current, "".join(held)))
                held = []
            current = conv
            held.append(letter)
        yield _table(done)
    if held:
        yield _table([row(current, "".join(held))])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "opens_with_system": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind) for at, kind in enumerate(kinds.values())], list(kinds))


def _outcome(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that edits leave: their place, the turn that they come from, and the role that they are given."""
    names = ["conv_id", "turn_no", "place", "new_role"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        rows = []
        for conv, audit, system in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            place = turn_no = 0
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(turn_no - system) % 2]
                    rows.append((conv, turn_no, None if edit == "I" else place, role))
                    turn_no += 1
                place += edit != "I"
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def examined(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, from 0, and its first ``fault``: blank, duplicate or truncated.

    ``follows`` tells whether its role may follow that of the turn before, and
    ``new_turn`` whether its turn number is a new one.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(in_order), F.substring("role", 1, 1))
    rows = rows.select(
        "*",
        (F.row_number().over(in_order) - 1).cast("bigint").alias("place"),
        (pair.isNull() | pair.isin("su", "ua", "au")).alias("follows"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(in_order).eqNullSafe(F.col("turn"))).alias("new_turn"),
    )
    fault = (
        F.when(~F.col("text").rlike(WORD_PATTERN), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.withColumn("fault", fault)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation with the cheapest edits, and the repaired turns.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns go by ``turn``, nulls first, ties by role and
    text. Null roles and texts count as empty. Rows without ``conv_id`` belong to
    no conversation and are left out. An empty table gives two empty results.

    The first result has a row per conversation: ``gaps`` in the turn numbers;
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` neighbours; ``cost``, and ``audit`` with the initials of the
    edits (keep, rerole, delete, insert). The second has ``conv_id``,
    ``turn_no`` (from 0), ``role`` and ``text``.
    """
    turns = stored(examined(conversations), "turns")
    initial = F.lower(F.substring("role", 1, 1))
    known = F.when(initial.isin("s", "u", "a") & (initial == F.substring("role", 1, 1)), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), DOOMED).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    letters = turns.select("conv_id", "place", letter.alias("letter")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = "conv_id bigint, cost bigint, audit string, opens_with_system boolean"
    edits = stored(letters.select("conv_id", "letter").mapInArrow(_repairs, kind), "edits")

    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("follows")).alias("illegal"),
    )
    left = edits.select("conv_id", "audit", "opens_with_system").mapInArrow(_outcome, "conv_id bigint, turn_no bigint, place bigint, new_role string")
    repaired = left.join(turns, ["conv_id", "place"], "left").select(
        "conv_id", "turn_no", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return found.join(edits.drop("opens_with_system"), "conv_id"), repaired


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines, read turn by turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], pa.int64()), pa.array([row[1] for row in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [digest.hexdigest()]})

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, sha256 string")

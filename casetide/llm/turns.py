"""Repairs damaged conversations with the fewest edits after which user and assistant take turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.scratch import Scratch

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# What has been kept so far: nothing, a system turn, up to a user's turn, up to an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
REROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5

# A conversation may end before any turn or after an assistant's; missing turns are inserted.
END = (0, 2 * INSERT, INSERT, 0)
ENDINGS = (("", ""), ("II", "ua"), ("I", "a"), ("", ""))


@lru_cache(maxsize=100_000)
def _step(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, str, int, int], ...]]:
    """One row's part of the backward pass.

    ``code`` is the letter of the row's role, in upper case if the text breaks off,
    or ``x`` if the row must go. ``after`` has what the rest costs from each state,
    less a constant. Returns the same for the time before the row, and for each
    state the cheapest edits up to and with the row (the ASCII-least of them), the
    roles that they give, the state they lead to and their cost.
    """
    letter = chr(code)
    role, broken = letter.lower(), TRUNCATED * letter.isupper()
    taken = []
    for state, (wanted, follows) in NEXT.items():
        options = [(DELETE + after[state], "D", "-", state, DELETE)]
        if letter != "x":
            if role == wanted:
                options.append((broken + after[follows], "K", role, follows, broken))
            if role == "s" and state == NOTHING:
                options.append((broken + after[SYSTEM], "K", role, SYSTEM, broken))
            options.append((REROLE + broken + after[follows], "R", wanted, follows, REROLE + broken))
        taken.append(min(options))
    moves = []
    for state in NEXT:
        options, edits, roles, at = [], "", "", state
        for inserted in range(3):
            total, edit, given, to, cost = taken[at]
            options.append((INSERT * inserted + total, edits + edit, roles + given, to, INSERT * inserted + cost))
            given, at = NEXT[at]
            edits, roles = edits + "I", roles + given
        moves.append(min(options))
    least = min(m[0] for m in moves)
    return tuple(m[0] - least for m in moves), tuple(m[1:] for m in moves)


def cheapest_edits(codes: bytes) -> tuple[int, str, str]:
    """The cost of the cheapest repair of a conversation, its edits and the roles that these give.

    Of equally cheap repairs it is the one whose edits come first in ASCII order.
    The costs of what follows are kept only before every block of about the square
    root of all rows. On the way forward each block computes its own ones again.
    """
    size = isqrt(len(codes)) + 1
    costs, checkpoints = END, []
    for begin in reversed(range(0, len(codes), size)):
        checkpoints.append(costs)
        for code in reversed(codes[begin:begin + size]):
            costs = _step(code, costs)[0]
    total, state, edits, roles = 0, NOTHING, [], []
    for begin in range(0, len(codes), size):
        costs, block = checkpoints.pop(), []
        for code in reversed(codes[begin:begin + size]):
            costs, moves = _step(code, costs)
            block.append(moves)
        for moves in reversed(block):
            edit, role, state, cost = moves[state]
            edits.append(edit)
            roles.append(role)
            total += cost
    edit, role = ENDINGS[state]
    return total + END[state], "".join([*edits, edit]), "".join([*roles, role])


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with their place in the conversation, their first fault and a letter for ``cheapest_edits``."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    by_text = Window.partitionBy("conv_id").orderBy("role", "text", F.asc_nulls_first("turn"))
    said = F.struct("role", "text")
    kept = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    judged = rows.withColumn("fault", F.when(kept == "", "blank").when(said == F.lag(said).over(by_text), "duplicate")
                             .when(~F.substring(kept, -1, 1).isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin(*ROLES), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    pair = F.concat(F.lag(initial).over(by_turn), initial)
    return judged.select("conv_id", (F.row_number().over(by_turn) - 1).alias("place"), "turn", "role", "text", "fault",
                         F.ascii(code).cast("byte").alias("code"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, pa.RecordBatch]]:
    """Slices of sorted batches that hold one ``conv_id`` each; the flag says whether a new one begins."""
    last: object = _groups
    for batch in batches:
        ids = batch.column(0)
        values = np.stack([ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()])
        borders = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        for begin, end in zip([0, *borders], [*borders, len(ids)], strict=True):
            if end > begin:
                conv_id = ids[int(begin)].as_py()
                yield conv_id, conv_id != last, batch.slice(begin, end - begin)
                last = conv_id


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest repair of each conversation; holds one byte for each row of one of them."""
    def planned(conv_id: int | None, codes: bytearray) -> pa.RecordBatch:
        cost, audit, roles = cheapest_edits(bytes(codes))
        return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([cost]), pa.array([audit]), pa.array([roles])],
                                          names=["conv_id", "cost", "audit", "roles"])

    codes, own, begun = bytearray(), None, False
    for conv_id, new, part in _groups(batches):
        if new and begun:
            yield planned(own, codes)
            codes = bytearray()
        own, begun = conv_id, True
        codes += part.column(1).to_numpy().tobytes()
    if begun:
        yield planned(own, codes)


def _edited_rows(batches: Iterator[pa.RecordBatch], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    """One row for each turn that a repair leaves, with the place of the row that it comes from, or null."""
    for batch in batches:
        for conv_id, audit, roles in zip(*(batch.column(k) for k in range(3)), strict=True):
            edits, given = (np.frombuffer(letters.as_py().encode(), np.uint8) for letters in (audit, roles))
            place = np.cumsum(edits != ord("I")) - 1
            left = np.flatnonzero(edits != ord("D"))
            for begin in range(0, len(left), most):
                at = left[begin:begin + most]
                new_role = np.where(given[at] == ord("u"), ROLES["u"], ROLES["a"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()] * len(at), pa.int64()), pa.array(at), pa.array(place[at], mask=edits[at] == ord("I")),
                     pa.array(new_role, pa.string(), mask=edits[at] == ord("K"))], names=["conv_id", "position", "place", "new_role"])


def repair_conversations(rows: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations, so that after at most one system turn user and assistant take turns.

    ``rows(conv_id, turn, role, text, ...)`` are taken by turn, nulls first, then by
    role and text. A null role or text counts as one space. A row's first fault
    counts: ``blank``, ``duplicate`` (the conversation has the same role and text
    before) or ``truncated`` (the last character that is no space is not one of
    ``.!?``). Blank and duplicate rows go. Edits are D (delete, cost 2), I (insert an
    empty turn, 5), K (keep, 0) and R (give the row the other role, 1); a truncated
    row that stays costs 5 more. A null ``conv_id`` is a conversation like any other.

    Returns two tables. The first has one row for each turn that is left: ``conv_id``,
    ``position`` (ascending), ``role`` and ``text``. The second has one row for each conversation, and for
    those in ``conversations(conv_id)`` that have no rows: ``conv_id``, ``gaps`` (turn
    numbers left out between the least and the greatest), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles do not follow each other),
    ``cost`` and ``audit``, the edits' letters in order.
    """
    plain = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    numbered = scratch.store(_numbered(plain), "numbered")
    in_order = numbered.select("conv_id", "code", "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    plans = scratch.store(in_order.mapInArrow(_plans, "conv_id long, cost long, audit string, roles string"), "plans")

    edited = plans.select("conv_id", "audit", "roles").mapInArrow(_edited_rows, "conv_id long, position long, place long, new_role string")
    source = numbered.select(F.col("conv_id").alias("own"), F.col("place").alias("at"), "role", "text")
    turns = (edited.join(source, F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("place") == F.col("at")), "left")
             .select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))

    zero = F.lit(0).cast("long")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), zero).alias("gaps")
    known = numbered.groupBy("conv_id").agg(gaps, *faults, F.count_if("illegal").alias("illegal"))
    joined = known.join(plans.select(F.col("conv_id").alias("own"), "cost", "audit"), F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("own")).distinct()
        joined = every.join(joined, F.col("own").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("own", "conv_id")
    numbers = [F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return turns, joined.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's turns as ``role:text`` with line breaks between, however long it is."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv_id: int | None, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

        digest, own = None, None
        for conv_id, new, part in _groups(batches):
            said = "\n".join(part.column(1).to_pylist()).encode()
            if new:
                if digest:
                    yield row(own, digest)
                digest, own = hashlib.sha256(said), conv_id
            else:
                digest.update(b"\n" + said)
        if digest:
            yield row(own, digest)

    said = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("said"), "position")
    return said.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digests, "conv_id long, sha256 string")

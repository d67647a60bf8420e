"""Repairing the turn order of chat conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows come with ``conv_id, turn, role, text``; their order is turn (nulls first),
then role, then text. Each row is kept, given another role or deleted, and empty turns may be
inserted; :func:`plan_repairs` finds the cheapest edits and :func:`repaired_turns` applies them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesync.session import staged

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for each truncated turn that stays

# The grammar: what has been said so far, and where the next role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that an inserted or re-labelled turn gets in each state.
FILL = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
ENDS = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

# What a row means for the edits is one letter: its role's initial (other roles: x), in upper case
# when it is truncated; a row that must go is a dot.
GONE = "."

PLAN_SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches, a bounded number at a time."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(df: DataFrame, ddl: str) -> tuple[str, pa.Schema]:
    """``conv_id`` as in ``df`` followed by the columns of ``ddl``, for Spark and for Arrow."""
    whole = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {ddl}"
    return whole, to_arrow_schema(StructType.fromDDL(whole))


def with_faults(turns: DataFrame) -> DataFrame:
    """Add the first ``fault`` of each row: blank, duplicate, truncated, or null for none.

    Blank: nothing but white space. Duplicate: role and text were seen earlier in the
    conversation. Truncated: the last character is no full stop, exclamation or question mark.
    """
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return turns.withColumn("fault", F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
                            .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and its ``signature`` of one letter per row.

    A conversation streams through one task row by row; only its letters are held.
    """
    faulty = with_faults(turns.select("conv_id", "turn", "role", "text").repartition("conv_id"))
    ordered = faulty.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    ddl, schema = _arrow_schema(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, signature string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                counts = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
                letters, illegal, different, low, high, before = [], 0, 0, None, None, None
                for _, turn, initial, fault in rows:
                    counts[fault] += 1
                    illegal += before is not None and before + (initial or " ") not in LEGAL_PAIRS
                    before = initial or " "
                    if turn is not None and turn != high:
                        different, low, high = different + 1, turn if low is None else low, turn
                    letter = before if before in "sua" else "x"
                    letters.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
                gaps = high - low + 1 - different if different else 0
                yield (conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, "".join(letters))

        return _batches(summaries(), schema)

    return ordered.mapInArrow(read, ddl)


@lru_cache(maxsize=1 << 16)
def _options(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Least cost and first edit for each grammar state, before a row and all that follows it.

    ``after`` has the least costs behind the row. No letter: the end of the conversation. Edits of
    equal cost start with different letters, so the first letter alone decides for the least audit.
    """
    best: list[tuple[float, str]] = []
    for state in range(4):
        if not letter:
            best.append((0, "") if state in ENDS else (float("inf"), ""))
            continue
        ways = [(after[state] + COST[DELETE], DELETE)]
        if letter != GONE:
            stays = TRUNCATED_COST if letter.isupper() else 0
            ways.append((after[NEXT[state, FILL[state]]] + COST[REROLE] + stays, REROLE))
            if (state, letter.lower()) in NEXT:
                ways.append((after[NEXT[state, letter.lower()]] + COST[KEEP] + stays, KEEP))
        best.append(min(ways))
    for _ in range(3):  # inserted turns lead from state to state in front of the same row
        best = [min(best[s], (best[NEXT[s, FILL[s]]][0] + COST[INSERT], INSERT)) for s in range(4)]
    return tuple(int(cost) for cost, _ in best), "".join(edit or "." for _, edit in best)


class SuffixAutomaton:
    """Cheapest edits of many signatures, which come sorted by their reversed letters.

    Signatures that end alike share the nodes of their common end. In this order the shared nodes
    are those on the path of the signature before, so only one path is held, and what each node
    knows for each grammar state (least cost, first edit) is worked out once.
    """

    def __init__(self) -> None:
        costs, edits = _options("", ())
        self.reversed, self.floor, self.costs, self.edits = "", [0], [costs], [edits]

    def repair(self, backwards: str) -> tuple[int, str]:
        """Least cost of a reversed signature, and its audit: the edits in order, ASCII-least of the cheapest."""
        shared = len(os.path.commonprefix([self.reversed, backwards]))
        for nodes in (self.floor, self.costs, self.edits):
            del nodes[shared + 1 :]
        for letter in backwards[shared:]:
            costs, edits = _options(letter, self.costs[-1])
            low = min(costs)  # costs are kept relative to their least, so that few different nodes exist
            self.floor.append(self.floor[-1] + low)
            self.costs.append(tuple(c - low for c in costs))
            self.edits.append(edits)
        self.reversed = backwards
        audit, state, node = [], START, len(backwards)
        while (edit := self.edits[node][state]) != ".":
            audit.append(edit)
            if edit == KEEP:
                state = NEXT[state, backwards[node - 1].lower()]
            elif edit != DELETE:
                state = NEXT[state, FILL[state]]
            node -= edit != INSERT
        return self.floor[-1] + self.costs[-1][START], "".join(audit)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its faults, and the cheapest edits that mend it.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other. Keeping a row is free, another role costs 3, an inserted turn 3, deleting 4;
    blank and repeated rows must go, and truncated rows that stay cost 3 more. ``audit`` has one
    letter per edit (K, R, I, D); of equally cheap audits the ASCII-least is taken.

    Null text counts as blank and a null or unknown role as one that can't stay. Extra columns are
    ignored. An empty table gives no rows.
    """
    known = signatures(turns)
    backwards = F.reverse("signature")
    ordered = known.repartitionByRange(F.left(backwards, F.lit(64)), F.xxhash64("conv_id")).sortWithinPartitions(backwards)
    ddl, schema = _arrow_schema(turns, PLAN_SCHEMA)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        return _batches(((*row[:-1], *automaton.repair(row[-1][::-1])) for row in _rows(batches)), schema)

    return ordered.mapInArrow(repair, ddl)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after their edits: ``conv_id, position, role, text``.

    Inserted turns have an empty text. Every partition holds whole conversations, one after the
    other and in order. A conversation of which nothing stays has no rows.
    """
    audits = plan.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    lines = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role", "text")
    together = audits.unionByName(lines).repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "text").select("conv_id", "role", "text")
    ddl, schema = _arrow_schema(turns, "position long, role string, text string")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                _, _, audit = next(rows)
                state, position = START, 0
                for step in audit:
                    _, role, text = (None, None, "") if step == INSERT else next(rows)
                    if step == DELETE:
                        continue
                    initial = role[0] if step == KEEP else FILL[state]
                    state = NEXT[state, initial]
                    yield conv_id, position, role if step == KEEP else ROLES[initial], text
                    position += 1

        return _batches(edited(), schema)

    return together.mapInArrow(edit, ddl)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation in :func:`repaired_turns`: its ``role:text`` lines joined by line ends.

    The lines stream through the digest in the order they have, so a long conversation is never held.
    """
    ddl, schema = _arrow_schema(repaired, "repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                state = sha256()
                for _, position, role, text in rows:
                    state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, state.hexdigest()

        return _batches(digests(), schema)

    return repaired.mapInArrow(digest, ddl)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired text, one row per conversation.

    The plan is written once, as both the edits and the result need it.
    """
    plan = staged(plan_repairs(turns), "repairs")
    digests = conversation_digests(repaired_turns(turns, plan))
    nothing = F.lit(sha256(b"").hexdigest())
    return plan.join(digests, plan["conv_id"].eqNullSafe(digests["conv_id"]), "left").select(
        plan["*"], F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

"""Repair of conversations whose turns are missing, repeated, blank or cut off.

A sound conversation is an optional system turn, then user and assistant in turn, ending
with the assistant.  Turns are kept (K), given another role (R), deleted (D) or inserted
(I), at the least total cost.

Each turn is a symbol: the initial of its role and its fault.  Equal neighbours make a
run.  What the rest of a conversation costs from each of four states is a vector; a turn
changes it by a min-plus matrix, and a run by powers of two of that matrix, which are
kept for all conversations.  A walk from the front then picks the edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What stands before the next turn: nothing, the system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The role that may be written in each state, and the state after it.
EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
NEVER = float("inf")

SPACES = r"\x20\x09-\x0D"
#: Rows of a conversation: its marks, then its turns.
MARKS, TURNS = 0, 1
#: Audits of conversations with at most this many runs are kept, as most of them recur.
SHORT_RUNS = 64
BATCH_CHARS = 4_000_000

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


def kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn of this role, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, after = EXPECTED[state]
    return after if initial == role[0] else None


def row_edits(state: int, symbol: tuple[str, str]) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn, in the order of the edits' letters."""
    initial, fault = symbol
    yield DELETE, DELETE_COST, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    kept = kept_state(state, initial)
    if kept is not None:
        yield KEEP, extra, kept
    yield REROLE, REROLE_COST + extra, EXPECTED[state][1]


def times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def applied(a: Matrix, v: Vector) -> Vector:
    return tuple(min(a[i][k] + v[k] for k in STATES) for i in STATES)


def _insertions() -> Matrix:
    """The cost of getting from one state to another by inserted turns alone."""
    rows = []
    for state in STATES:
        row, at, cost = [NEVER] * 4, state, 0
        while row[at] == NEVER:
            row[at] = cost
            at, cost = EXPECTED[at][1], cost + INSERT_COST
        rows.append(tuple(row))
    return tuple(rows)


INSERTIONS = _insertions()
#: What is left to pay after the last turn.
END = applied(INSERTIONS, (0, NEVER, NEVER, 0))


@lru_cache(maxsize=4096)
def power(symbol: tuple[str, str], k: int) -> Matrix:
    """The transition of 2**k turns with this symbol, insertions before each included."""
    if k:
        return times(power(symbol, k - 1), power(symbol, k - 1))
    step = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, after in row_edits(state, symbol):
            step[state][after] = min(step[state][after], cost)
    return times(INSERTIONS, tuple(map(tuple, step)))


def advanced(symbol: tuple[str, str], n: int, rest: Vector) -> Vector:
    """The cost from before n turns with this symbol, given the cost from after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            rest = applied(power(symbol, k), rest)
    return rest


@lru_cache(maxsize=65536)
def short_audit(runs: tuple[tuple[tuple[str, str], int], ...]) -> str:
    return "".join(audit(runs))


def audit(runs: Iterable[tuple[tuple[str, str], int]]) -> Iterator[str]:
    """The letters of the cheapest edits; of several, those first in ASCII order."""
    runs = list(runs)
    after = [END]
    for symbol, n in reversed(runs):
        after.append(advanced(symbol, n, after[-1]))
    after.pop()
    state = START
    for symbol, n in runs:
        rests = [after.pop()]
        for _ in range(n):
            rests.append(applied(power(symbol, 0), rests[-1]))
        while len(rests) > 1:
            here, rest = rests[-1][state], rests[-2]
            edits = [*row_edits(state, symbol), (INSERT, INSERT_COST, EXPECTED[state][1])]
            letter, to = min((e, s) for e, cost, s in edits
                             if cost + (rests[-1] if e == INSERT else rest)[s] == here)
            yield letter
            state = to
            if letter != INSERT:
                rests.pop()
    while END[state]:
        yield INSERT
        state = EXPECTED[state][1]


def _with_marks(turns: DataFrame) -> DataFrame:
    """Turns as symbols, equal ones counted, before the turns with their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.sha2(F.concat_ws(":", role, text), 256).alias("digest"))
    blank = ~F.col("text").rlike(f"[^{SPACES}]")
    cut = ~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")
    counted = (rows.select("conv_id", "turn", "role", "digest",
                           F.when(blank, BLANK).when(cut, TRUNCATED).otherwise(SOUND).alias("fault"))
               .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("n")))
    earlier = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn NULLS FIRST) > 1")
    marks = counted.select("conv_id", F.lit(MARKS).alias("part"), "turn", "role", "digest", "fault", "n",
                           earlier.alias("repeats"), F.lit(None).cast("string").alias("text"))
    return marks.unionByName(rows.withColumn("part", F.lit(TURNS)), allowMissingColumns=True)


def _symbols(marks: Iterable[tuple]) -> Iterator[tuple[tuple[str, str], int]]:
    """The runs of a conversation from its counted turns (role, fault, n, repeats)."""
    def each():
        for role, fault, n, repeats in marks:
            initial = role[:1]
            if fault == BLANK or repeats:
                yield (initial, fault if fault == BLANK else DUPLICATE), n
            else:
                yield (initial, fault), 1
                if n > 1:
                    yield (initial, DUPLICATE), n - 1
    for symbol, run in groupby(each(), key=lambda item: item[0]):
        yield symbol, sum(n for _, n in run)


def _walked(edits: Iterable[str], faults: Iterator[str], turns: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of a conversation with their edits, and the inserted ones among them."""
    state, previous = START, None
    for position, edit in enumerate(edits, 1):
        if edit == INSERT:
            role, state = EXPECTED[state]
            yield position, None, None, False, INSERT, INSERT_COST, role, ""
            continue
        turn, role, text = next(turns)
        fault, initial, cost = next(faults), role[:1], 0
        illegal = previous is not None and previous + initial not in ("su", "ua", "au")
        if edit == DELETE:
            cost = DELETE_COST
        elif edit == REROLE:
            cost = REROLE_COST
            role, state = EXPECTED[state]
        else:
            state = kept_state(state, initial)
        if fault == TRUNCATED and edit != DELETE:
            cost += TRUNCATED_COST
        yield position, turn, fault, illegal, edit, cost, role, text
        previous = initial


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows whose last column is a text, in batches of bounded size."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 100 + len(row[-1])
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Per conversation, its marks come first, then its turns."""
    for conv_id, own in groupby(rows, itemgetter(0)):
        for part, own in groupby(own, itemgetter(1)):
            if part == MARKS:
                runs = tuple(_symbols(row[3:7] for row in own))
                continue
            edits = short_audit(runs) if len(runs) <= SHORT_RUNS else audit(runs)
            faults = (fault for (_, fault), n in runs for _ in range(n))
            for turn in _walked(edits, faults, ((row[2], row[3], row[7]) for row in own)):
                yield conv_id, *turn


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and edit, and the turns that the repair inserts.

    Takes conv_id, turn, role and text; other columns are not read.  Returns conv_id,
    position (1, 2, ... in the conversation), turn, fault (blank, duplicate: role and text
    seen earlier, truncated, or empty; null for an inserted turn), illegal (its role can't
    follow the role before it), edit (K, R, D or I), cost, and the repaired role and text.
    Without the deleted rows this is the repaired conversation.

    Turns are taken by number, those without one first, those of equal number by role and
    content.  Turns without conv_id form one conversation; a null role or text is empty.

    A conversation's rows lie in order in one partition.  They stream through its task,
    which holds a few bytes per turn but no texts, so a very long conversation fits.
    """
    marked = _with_marks(turns)
    ordered = marked.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", F.asc_nulls_first("turn"), "role", "digest")
    rows = ordered.select("conv_id", "part", "turn", "role", "fault", "n", "repeats", "text")
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), StructField("position", LongType()),
                         StructField("turn", turns.schema["turn"].dataType), StructField("fault", StringType()),
                         StructField("illegal", BooleanType()), StructField("edit", StringType()),
                         StructField("cost", LongType()), StructField("role", StringType()),
                         StructField("text", StringType())])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), arrow), schema)


def _summed(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter(0)):
        audit, counts, illegals, total, digest = [], Counter(), 0, 0, hashlib.sha256()
        turns, first, last, joined = 0, None, None, False
        for _, _, turn, fault, illegal, edit, cost, role, text in own:
            audit.append(edit)
            counts[fault] += 1
            illegals += illegal
            total += cost
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            if edit != DELETE:
                digest.update((f"\n{role}:{text}" if joined else f"{role}:{text}").encode())
                joined = True
        gaps = last - first + 1 - turns if turns else 0
        yield (conv_id, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegals, total, digest.hexdigest(),
               "".join(audit))


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, which must come straight from
    there, as it relies on the order of the rows.

    Returns conv_id, gaps (numbers missing between the first and the last turn), the counts
    blank, duplicate, truncated and illegal, cost, repaired_sha256 (of the repaired turns as
    lines ``role:text``) and audit (the edits' letters in order).
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([repaired.schema["conv_id"], *(StructField(c, LongType()) for c in counts),
                         StructField("repaired_sha256", StringType()), StructField("audit", StringType())])
    arrow = to_arrow_schema(schema)
    return repaired.mapInArrow(lambda batches: _batches(_summed(_rows(batches)), arrow), schema)

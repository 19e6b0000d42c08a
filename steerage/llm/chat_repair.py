"""Find and mend broken conversations by generalised LR parsing.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user and an assistant message. Each message may be kept, given
another role or deleted, and empty ones may be put in; every edit has a cost.
The parser carries all stacks of the role grammar at once, and where two ways
of editing lead to the same stack, only the one with the smaller cost (then the
smaller audit string) goes on.

A conversation may hold any share of all messages. So messages are put in order
by range, numbered, and parsed in pieces of bounded size: a piece that starts
inside a conversation is parsed from every stack it may meet. Joining the
pieces needs their costs and audits only, not their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.llm.tables import written

#: Messages in a piece, as a power of two.
PIECE_BITS = 12
#: What stands for a null conversation id or turn in orders and joins.
_NONE = -(1 << 63)

# The LR automaton of: Chat -> s Pairs | Pairs | nothing; Pairs -> Pairs Pair | Pair; Pair -> u a.
_SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 6}, 3: {"u": 2}, 5: {"u": 2}}
_REDUCE = {4: (1, "Pairs"), 6: (2, "Pair"), 7: (2, "Pairs")}
_GOTO = {(0, "Pair"): 4, (1, "Pair"): 4, (0, "Pairs"): 3, (1, "Pairs"): 5, (3, "Pair"): 7, (5, "Pair"): 7}
_ACCEPT = {0, 3, 5}
#: All stacks between two messages; pieces name them by their place here.
STACKS = [(0,), (0, 1), (0, 2), (0, 3), (0, 1, 2), (0, 1, 5), (0, 3, 2), (0, 1, 5, 2)]


@dataclass(frozen=True)
class Costs:
    """What edits cost; a message that breaks off costs ``cut_off`` more if it stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


#: For each stack, the cheapest way to it: cost and audit.
Heads = dict[tuple[int, ...], tuple[int, str]]


@lru_cache(maxsize=4096)
def _after(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a message of the role with this initial, if there may be one."""
    state = _SHIFT.get(stack[-1], {}).get(role)
    if state is None:
        return None
    stack = (*stack, state)
    while stack[-1] in _REDUCE:
        size, whole = _REDUCE[stack[-1]]
        stack = stack[:-size]
        stack = (*stack, _GOTO[stack[-1], whole])
    return stack


def _offer(heads: Heads, stack: tuple[int, ...] | None, cost: int, audit: str) -> bool:
    """Keep this way to ``stack`` if it is the best so far."""
    if stack is None or (stack in heads and heads[stack] <= (cost, audit)):
        return False
    heads[stack] = (cost, audit)
    return True


def _with_inserts(heads: Heads, costs: Costs) -> Heads:
    """All stacks that putting in messages can reach."""
    changed = list(heads)
    while changed:
        stack = changed.pop()
        cost, audit = heads[stack]
        changed += [to for role in "ua" if _offer(heads, to := _after(stack, role), cost + costs.insert, audit + "I")]
    return heads


def _read(heads: Heads, role: str, fault: str | None, costs: Costs) -> Heads:
    """The heads after one more message."""
    new: Heads = {}
    for stack, (cost, audit) in heads.items():
        _offer(new, stack, cost + costs.delete, audit + "D")
        if fault not in ("blank", "duplicate"):
            stays = cost + (costs.cut_off if fault == "truncated" else 0)
            _offer(new, _after(stack, role), stays, audit + "K")
            for other in "ua":
                _offer(new, _after(stack, other), stays + costs.rerole, audit + "R")
    return _with_inserts(new, costs)


def _groups(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows as tuples, grouped by their first ``width`` columns."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
    return groupby(rows, key=itemgetter(*range(width)) if width > 1 else lambda row: (row[0],))


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches. At most ``size`` rows or 4 MB of text wait."""
    waiting, weight = [], 0
    for row in rows:
        waiting.append(row)
        weight += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == size or weight > 1 << 22:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in waiting], schema)
            waiting, weight = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in waiting], schema)


_WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PIECES = pa.schema([("conv", pa.int64()), ("piece", pa.int64()), ("ways", _WAYS), ("faults", pa.list_(pa.int64())), ("turns", pa.list_(pa.int64())), ("roles", pa.string())])
_PIECES_SQL = "conv long, piece long, ways array<struct<start: int, end: int, cost: long, audit: string>>, faults array<long>, turns array<long>, roles string"
_LEGAL = {"su", "ua", "au"}


def _parse_pieces(batches: Iterator[pa.RecordBatch], costs: Costs) -> Iterator[pa.RecordBatch]:
    """For every piece, the best way from each stack to each other one."""

    def rows() -> Iterator[tuple]:
        for (conv, piece), group in _groups(batches, 2):
            messages = list(group)
            starts = [STACKS[0]] if messages[0][-1] else STACKS
            every = [_with_inserts({stack: (0, "")}, costs) if messages[0][-1] else {stack: (0, "")} for stack in starts]
            faults, turns, illegal, last = {"blank": 0, "duplicate": 0, "truncated": 0}, [None, None, 0], 0, None
            for _, _, _, turn, role, fault, _ in messages:
                every = [_read(heads, role, fault, costs) for heads in every]
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != turns[1]:
                    turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
                illegal += last is not None and last + role not in _LEGAL
                last = role
            ways = [{"start": STACKS.index(start), "end": STACKS.index(end), "cost": cost, "audit": audit} for start, heads in zip(starts, every, strict=True) for end, (cost, audit) in heads.items()]
            yield conv, piece, ways, [*faults.values(), illegal], turns, messages[0][4] + last

    return _batched(rows(), _PIECES, 500)


_CHOSEN = pa.schema([("conv", pa.int64()), ("piece", pa.int64()), ("start", pa.int32()), ("edits", pa.string()), ("first", pa.bool_()), ("gaps", pa.int64()), *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
_CHOSEN_SQL = "conv long, piece long, start int, edits string, first boolean, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through each whole conversation, piece by piece. The
    first piece's row carries the conversation's figures."""

    def rows() -> Iterator[tuple]:
        for (conv,), group in _groups(batches, 1):
            # For each stack: cost, audit and the (piece, start, edits) chain that led to it.
            heads: dict[int, tuple] = {0: (0, "", None)}
            totals, low, high, distinct, last = [0, 0, 0, 0], None, None, 0, None
            for _, piece, ways, faults, (first_turn, last_turn, turns), roles in group:
                new: dict[int, tuple] = {}
                for way in ways:
                    if way["start"] in heads:
                        cost, audit, chain = heads[way["start"]]
                        found = (cost + way["cost"], audit + way["audit"])
                        if way["end"] not in new or found < new[way["end"]][:2]:
                            new[way["end"]] = (*found, (piece, way["start"], way["audit"], chain))
                heads = new
                totals = [a + b for a, b in zip(totals, faults, strict=True)]
                totals[3] += last is not None and last + roles[0] not in _LEGAL
                last = roles[1]
                if turns:
                    distinct += turns - (first_turn == high)
                    low, high = first_turn if low is None else low, last_turn
            cost, audit, chain = min((head for end, head in heads.items() if STACKS[end][-1] in _ACCEPT), key=itemgetter(0, 1))
            gaps = 0 if low is None else high - low + 1 - distinct
            while chain:
                piece, start, edits, chain = chain
                figures = (None,) * 7 if chain else (gaps, *totals, cost, audit)
                yield conv, piece, start, edits, not chain, *figures

    return _batched(rows(), _CHOSEN)


_MESSAGES = pa.schema([("conv", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_ROLES = {"u": "user", "a": "assistant"}


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mended messages. Each piece's edits stand in front of its messages."""

    def rows() -> Iterator[tuple]:
        stack, edits, left = STACKS[0], iter(""), 0
        for batch in batches:
            for conv, _, place, start, own, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if place < 0:
                    stack, edits, left = STACKS[start], iter(own), len(own) - own.count("I")
                else:
                    left -= 1
                    for edit in edits:
                        if edit == "I":
                            stack, new = _put_in(stack)
                            yield conv, edit, new, ""
                            continue
                        if edit == "K":
                            stack = _after(stack, role[:1])
                            yield conv, edit, role, text
                        elif edit == "R":
                            stack, new = _put_in(stack)
                            yield conv, edit, new, text
                        break
                if place >= 0 and not left:
                    # What is put in behind the last message of a piece.
                    for edit in edits:
                        stack, new = _put_in(stack)
                        yield conv, edit, new, ""

    return _batched(rows(), _MESSAGES)


def _put_in(stack: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """The stack after a user or assistant message, whichever may come, and its role."""
    role = "u" if _after(stack, "u") else "a"
    return _after(stack, role), _ROLES[role]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines ``role:text``, fed message by message."""

    def rows() -> Iterator[tuple]:
        for (conv,), group in _groups(batches, 1):
            digest, between = hashlib.sha256(), ""
            for _, _, role, text in group:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv, digest.hexdigest()

    return _batched(rows(), pa.schema([("conv", pa.int64()), ("repaired_sha256", pa.string())]))


def _numbered(conversations: DataFrame) -> DataFrame:
    """Messages in order, each with its place among all and its piece. Written
    once, so that a repeated task finds the same pieces."""
    some = "[^\\x20\\x09-\\x0D]"
    conv, at = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NONE)), F.coalesce(F.col("turn").cast("long"), F.lit(_NONE))
    columns = {"conv": conv, "turn": F.col("turn").cast("long"), "at": at, "role": F.coalesce("role", F.lit(" ")), "text": F.coalesce("text", F.lit(" "))}
    rows = conversations.select(*[column.alias(name) for name, column in columns.items()]).withColumn("same", F.xxhash64("role", "text"))
    order = ["conv", "at", "role", "same"]
    faults = F.when(~F.col("text").rlike(some), "blank").when(~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), "truncated")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return written(ordered.withColumns({"piece": F.shiftright("place", PIECE_BITS), "fault": faults}).drop("at"), "messages")


def _with_duplicates(numbered: DataFrame) -> DataFrame:
    """Messages without their texts; those whose role and text stand earlier in
    their conversation are marked. A text repeated in most messages is joined
    in ``copies`` parts."""
    copies = 16
    rows = numbered.select("conv", "piece", "place", "turn", "role", "fault", "same", F.pmod("place", F.lit(copies)).alias("part"))
    repeated = rows.groupBy("conv", "same").agg(F.min("place").alias("earliest"), F.count("*").alias("times")).where("times > 1")
    spread = repeated.select("conv", "same", "earliest", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("part"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("place") > F.col("earliest"), "duplicate").otherwise(F.col("fault"))
    return rows.join(spread, ["conv", "same", "part"], "left").withColumn("fault", fault)


def _solved(numbered: DataFrame, costs: Costs) -> DataFrame:
    """The edits of every piece and the figures of every conversation."""
    rows = _with_duplicates(numbered)
    begins = numbered.groupBy("conv").agg(F.min("piece").alias("piece")).withColumn("begins", F.lit(True))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1)).alias("role")
    light = rows.select("conv", "piece", "place", "turn", initial, "fault").join(begins, ["conv", "piece"], "left")
    light = light.select("conv", "piece", "place", "turn", "role", "fault", F.coalesce("begins", F.lit(False)).alias("begins"))
    pieces = light.repartition("conv", "piece").sortWithinPartitions("conv", "piece", "place").mapInArrow(lambda batches: _parse_pieces(batches, costs), _PIECES_SQL)
    return written(pieces.repartition("conv").sortWithinPartitions("conv", "piece").mapInArrow(_join_pieces, _CHOSEN_SQL), "chat-edits")


def _mended(numbered: DataFrame, solved: DataFrame) -> DataFrame:
    """The mended messages, whole conversations together and in order."""
    edits = solved.select("conv", "piece", F.lit(-1).cast("long").alias("place"), "start", "edits", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = numbered.select("conv", "piece", "place", F.lit(None).cast("int").alias("start"), F.lit(None).cast("string").alias("edits"), "role", "text")
    return edits.unionAll(rows).repartition("conv").sortWithinPartitions("conv", "piece", "place").mapInArrow(_replay, "conv long, edit string, role string, text string")


def _named(conv: str = "conv") -> F.Column:
    return F.when(F.col(conv) != _NONE, F.col(conv)).alias("conv_id")


def repaired_messages(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The messages of all conversations after the cheapest edits: conv_id,
    position (from 0), edit (``K`` kept, ``R`` other role, ``I`` put in), role
    and text. Rows are read as in ``repair_report``."""
    numbered = _numbered(conversations)
    # Conversations are whole within a partition, so a number along it keeps their order.
    mended = _mended(numbered, _solved(numbered, costs)).withColumn("order", F.monotonically_increasing_id())
    mended = written(mended, "mended-messages")
    starts = mended.groupBy("conv").agg(F.min("order").alias("start"))
    return mended.join(starts, "conv").select(_named(), (F.col("order") - F.col("start")).alias("position"), "edit", "role", "text")


def repair_report(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: conv_id, gaps (turn numbers missing between its
    smallest and largest), blank, duplicate and truncated messages (the first
    that applies), illegal neighbours, cost and audit of the cheapest repair
    (one of ``D``, ``I``, ``K``, ``R`` per edit; ties to the smaller string) and
    the SHA-256 of the repaired lines ``role:text``.

    Messages are read by turn, those without a turn first, then by role.
    A null role or text counts as one space, so such a message goes or gets a
    role. Rows without a conv_id form one conversation. Repeated rows are
    duplicates. An empty table gives no rows; other columns play no part."""
    numbered = _numbered(conversations)
    solved = _solved(numbered, costs)
    digests = _mended(numbered, solved).mapInArrow(_digest, "conv long, repaired_sha256 string")
    figures = solved.where("first").select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return figures.join(digests, "conv", "left").select(_named(), *figures.columns[1:], F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

"""Repair of conversation structure: the cheapest edits that make user and assistant take turns.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant
turn. A row has one fault at most, the first that holds: ``blank`` (no text), ``duplicate`` (role and
text seen earlier in the conversation) or ``truncated`` (the text doesn't end a sentence). Edits and costs:

* K: keep a row whose role fits, 0
* R: give a row the role user or assistant, 3
* D: delete a row, 4; blank and duplicate rows must go
* I: insert an empty user or assistant turn anywhere, 3

Each truncated row that stays costs 3 more. Of equally cheap edits, those whose letters (the audit) come
first in ASCII order are taken.

The search keeps one best audit for each place in the pattern. Audits are linked nodes, so they share
their beginnings. Each node knows ancestors at distances of powers of two and a rolling hash. Ties are
decided at the first letter that differs, which is found by halving over equal hashes; equal hashes
of different nodes are verified letter by letter.

Rows follow their turn (missing turns first), then role and text. A missing role or text counts as one
space. Rows without a conversation id form a conversation. Roles count by their first letter. Texts
pass through the tasks row by row; what is held for a whole conversation is its audit and a short digest of each row.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratecraft.session import map_arrow

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_CACHED_ROWS = 64

# Places in the pattern, and where a role's initial leads from each: 0 nothing yet, 1 after the system turn,
# 2 after a user turn, 3 after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)


class Audit:
    """The edits up to a place: the last edit, and ancestors at distances 1, 2, 4, and so on."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.length, self.hash, self.up = 0, 0, ()
            return
        self.length, self.hash = before.length + 1, (before.hash * _BASE + ord(letter)) % _PRIME
        up, k = [before], 0
        while k < len(up[k].up):
            up.append(up[k].up[k])
            k += 1
        self.up = tuple(up)

    def at(self, length: int) -> Audit:
        """The ancestor of a given length."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        out, node = [], self
        while node.length:
            out.append(node.letter)
            node = node.up[0]
        return "".join(reversed(out))


def equal(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length have the same letters; equal hashes are verified."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` sorts before ``b``."""
    x, y = a.at(b.length), b.at(a.length)
    if equal(x, y):
        return a.length < b.length
    low, high = 0, x.length  # equal up to low letters, different at high
    while high - low > 1:
        middle = (low + high) // 2
        if equal(x.at(middle), y.at(middle)):
            low = middle
        else:
            high = middle
    return x.at(high).letter < y.at(high).letter


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and audit for rows that are two characters each: the role's initial, and the fault or a blank.

    The faults are b, d and t.
    """
    best: list[tuple[int, Audit] | None] = [(0, Audit()), None, None, None]

    def offer(found: list, place: int, cost: int, before: Audit, letter: str) -> None:
        if found[place] is None or cost < found[place][0]:
            found[place] = (cost, Audit(before, letter))
        elif cost == found[place][0] and comes_first(own := Audit(before, letter), found[place][1]):
            found[place] = (cost, own)

    def insert(found: list) -> None:
        for place, into in ((0, 2), (1, 2), (3, 2), (2, 3)):  # more than two insertions in a row never pay
            if found[place]:
                offer(found, into, found[place][0] + COSTS[INSERT], found[place][1], INSERT)

    insert(best)
    for at in range(0, len(rows), 2):
        initial, fault = rows[at], rows[at + 1]
        found: list[tuple[int, Audit] | None] = [None] * 4
        stays = TRUNCATED_COST if fault == "t" else 0
        for place, known in enumerate(best):
            if known is None:
                continue
            cost, audit = known
            offer(found, place, cost + COSTS[DELETE], audit, DELETE)
            if fault not in "bd":
                if initial in NEXT[place]:
                    offer(found, NEXT[place][initial], cost + stays, audit, KEEP)
                for role in ROLES:
                    if role in NEXT[place]:
                        offer(found, NEXT[place][role], cost + COSTS[REROLE] + stays, audit, REROLE)
        insert(found)
        best = found
    ends = [best[place] for place in COMPLETE if best[place]]
    least = min(cost for cost, _ in ends)
    audits = [audit for cost, audit in ends if cost == least]
    first = audits[0] if len(audits) < 2 or comes_first(*audits) else audits[1]
    return least, first.letters()


_known_edits = functools.lru_cache(maxsize=100_000)(cheapest_edits)


class Row(NamedTuple):
    conversation: object
    turn: int | None
    role: str
    text: str
    present: bool
    repair: dict | None


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Row]]:
    """Rows of sorted batches, one conversation after the other."""
    rows = (Row(*values) for batch in batches for at in range(0, batch.num_rows, 1000)
            for values in zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns)))
    row = next(rows, None)
    while row is not None:
        key = row.conversation

        def own() -> Iterator[Row]:
            nonlocal row
            while row is not None and row.conversation == key:
                current, row = row, next(rows, None)
                yield current

        yield own()


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of each conversation."""
    held = []
    for conversation in _by_conversation(batches):
        seen, codes, turns, last = set(), [], [None, None, 0], None
        faults, illegal, key = {"b": 0, "d": 0, "t": 0}, 0, None
        for row in conversation:
            key = row.conversation
            if not row.present:
                continue
            if row.turn is not None and row.turn != turns[1]:
                turns = [row.turn if turns[0] is None else turns[0], row.turn, turns[2] + 1]
            digest = hashlib.blake2b(f"{len(row.role)}:{row.role}{row.text}".encode(), digest_size=16).digest()
            ending = row.text.rstrip(BLANKS)[-1:]
            fault = "b" if not ending else "d" if digest in seen else "t" if ending not in ".!?" else " "
            seen.add(digest)
            faults[fault] = faults.get(fault, 0) + 1
            initial = row.role[:1] or " "
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            codes.append(initial + fault)
            last = initial
        coded = "".join(codes)
        cost, audit = (_known_edits if len(codes) <= _CACHED_ROWS else cheapest_edits)(coded)
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        held.append((key, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit))
        if len(held) == 1000 or len(audit) > 100_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


_SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["conversation", *_SUMMARY, "audit"])


def repaired_turns(audit: str, rows: Iterator[Row]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn of one conversation after its edits."""
    place = 0
    for edit in audit:
        row = None if edit == INSERT else next(rows)
        if edit != DELETE:
            role = row.role if edit == KEEP else ROLES["a" if place == 2 else "u"]
            place = NEXT[place][role[0]]
            yield role, row.text if row else "", edit


def _ready(rows: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    return rows.select("conversation", F.col("turn").cast("long").alias("turn"), text("role"), text("text"),
                       F.lit(True).alias("present"))


def _in_order(rows: DataFrame) -> DataFrame:
    order = ["conversation", "present", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conversation").sortWithinPartitions(*order)


def find_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: counts of its faults, and the cost and audit of its cheapest repair.

    ``rows`` has the columns ``conversation``, ``turn``, ``role`` and ``text``. ``conversations`` may name
    further conversations (column ``conversation``) that have no rows. ``gaps`` counts the turn numbers
    missing between the first and the last one, ``illegal`` the neighbours whose roles can't follow each other.
    """
    ready = _ready(rows)
    if conversations is not None:
        ready = ready.unionByName(conversations.select("conversation", F.lit(False).alias("present")), allowMissingColumns=True)
    schema = StructType([rows.schema["conversation"], *(StructField(name, LongType()) for name in _SUMMARY), StructField("audit", StringType())])
    return map_arrow(_in_order(ready.withColumn("repair", F.lit(None))), _inspect, schema)


def _edit(rows: DataFrame, repairs: DataFrame, edit, columns: StructType) -> DataFrame:
    """``edit`` over each conversation: it gets the repair and the ordered rows, and returns rows of ``columns``."""
    headers = repairs.select("conversation", F.lit(False).alias("present"), F.struct(*_SUMMARY, "audit").alias("repair"))
    schema = StructType([rows.schema["conversation"], *columns])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((header.conversation, *out) for conversation in _by_conversation(batches)
                 for header in [next(conversation)] for out in edit(header.repair, conversation))
        while part := list(itertools.islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], schema.names)

    return map_arrow(_in_order(_ready(rows).unionByName(headers, allowMissingColumns=True)), task, schema)


def repaired(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: one row per turn, with its new position and the edit that it owes its place to."""
    def edit(repair: dict, own: Iterator[Row]) -> Iterator[tuple]:
        return ((position, *turn) for position, turn in enumerate(repaired_turns(repair["audit"], own)))

    return _edit(rows, repairs, edit, StructType([StructField("position", LongType()), *(
        StructField(name, StringType()) for name in ("role", "text", "edit"))]))


def repair_digests(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``repairs`` with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""
    def edit(repair: dict, own: Iterator[Row]) -> Iterator[tuple]:
        digest, line = hashlib.sha256(), ""
        for role, text, _ in repaired_turns(repair["audit"], own):
            digest.update(f"{line}{role}:{text}".encode())
            line = "\n"
        yield *repair.values(), digest.hexdigest()

    return _edit(rows, repairs, edit, StructType([*(StructField(name, LongType()) for name in _SUMMARY), *(
        StructField(name, StringType()) for name in ("audit", "repaired_sha256"))]))

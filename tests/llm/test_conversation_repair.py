"""Conversation repair against a search of all edits. The turns are invented, some of them broken on purpose."""

import hashlib
import random

import pytest

from ratecraft.llm import conversation_repair as repair
from ratecraft.llm.queries import repaired_conversations


def every_repair(rows: str, spare: int = 4) -> list[tuple[int, str]]:
    """Cost and audit of all repairs with up to ``spare`` insertions."""
    found = []

    def go(at, place, cost, audit, inserted):
        if at == len(rows) and place in repair.COMPLETE:
            found.append((cost, audit))
        roles = [role for role in "ua" if role in repair.NEXT[place]]
        if inserted < spare:
            for role in roles:
                go(at, repair.NEXT[place][role], cost + 3, audit + "I", inserted + 1)
        if at < len(rows):
            initial, fault = rows[at:at + 2]
            go(at + 2, place, cost + 4, audit + "D", inserted)
            if fault not in "bd":
                stays = 3 * (fault == "t")
                if initial in repair.NEXT[place]:
                    go(at + 2, repair.NEXT[place][initial], cost + stays, audit + "K", inserted)
                for role in roles:
                    go(at + 2, repair.NEXT[place][role], cost + stays + 3, audit + "R", inserted)

    go(0, 0, 0, "", 0)
    return found


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(3)
    for _ in range(800):
        rows = "".join(rng.choice("suauax ") + rng.choice("   bdt") for _ in range(rng.randrange(5)))
        assert repair.cheapest_edits(rows) == min(every_repair(rows)), rows


@pytest.mark.parametrize("prime", [repair._PRIME, 7])  # a tiny prime makes hashes collide
def test_audits_are_compared_by_their_letters(monkeypatch, prime):
    monkeypatch.setattr(repair, "_PRIME", prime)
    rng, nodes = random.Random(4), [repair.Audit()]
    for _ in range(400):
        nodes.append(repair.Audit(rng.choice(nodes[-6:]), rng.choice("KD")))
    for _ in range(3000):
        a, b = rng.sample(nodes, 2)
        if a.letters() != b.letters():
            assert repair.comes_first(a, b) == (a.letters() < b.letters())


TURNS = [(1, 1, "user", "Hello there."), (1, 2, "assistant", "Good day!"),
         (2, 5, "user", "One."), (2, None, "system", "Be kind."), (2, 9, "user", "Two, and"), (2, 9, "user", "Two, and"), (2, 11, "assistant", None),
         (None, 1, None, "Who?"), (None, None, "user", " \n"), (4, 1, "assistant", "x.")]


def test_repairs_of_odd_conversations(spark):
    rows = spark.createDataFrame([(*turn, 0) for turn in TURNS], "conv_id long, turn long, role string, text string, audit int").repartition(3)
    found = {r.conv_id: r for r in repaired_conversations(rows, spark.createDataFrame([(1,), (3,)], "conv_id long")).collect()}
    counts = {key: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for key, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 0, 0, 0, ""),
                      2: (4, 1, 1, 1, 2, 14, "KKRDD"), None: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 0, 3, "IK")}
    digest = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[3].repaired_sha256 == digest([]) and found[None].repaired_sha256 == digest([])
    assert found[2].repaired_sha256 == digest(["system:Be kind.", "user:One.", "assistant:Two, and"])
    assert found[4].repaired_sha256 == digest(["user:", "assistant:x."])
    turns = rows.withColumnRenamed("conv_id", "conversation")
    kept = repair.repaired(turns, repair.find_repairs(turns)).filter("conversation = 4").collect()
    assert sorted(tuple(r) for r in kept) == [(4, 0, "user", "", "I"), (4, 1, "assistant", "x.", "K")]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_conversations(rows, rows.select("conv_id")).count() == 0

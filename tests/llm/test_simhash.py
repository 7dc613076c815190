"""SimHash components against all pairs, on invented texts with copies, near copies and odd rows."""

import os
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ratecraft.llm import simhash
from ratecraft.llm.queries import similar_fingerprints


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(rows):
    prints = np.array([plain_fingerprint(text) for _, text in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(rows))
    while True:
        lower = np.where(near, label[None, :], len(rows)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[label[i]] = min(smallest.get(label[i], doc), doc)
    return sorted(((doc, f"{int(prints[i]):016x}", smallest.get(label[i])) for i, (doc, _) in enumerate(rows)), key=str)


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    page = [word() for _ in range(250)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one "), (6, "one two"), (7, "É one two é x"), (7, "other text of a repeated id"),
            (None, "no id at all here"), (8, " ".join(page)), (9, " ".join(page))]
    for i in range(150):  # a template whose pages differ in one or two words
        own = list(page)
        for _ in range(1 + i % 2):
            own[rng.randrange(250)] = word()
        rows.append((200 - i, " ".join(own)))
    return rows + [(300 + i, " ".join(word() for _ in range(30))) for i in range(60)]


@pytest.mark.parametrize("group_size", [simhash.GROUP_SIZE, 8])  # tiny groups are all divided
def test_components_equal_all_pairs(spark, group_size):
    docs = spark.createDataFrame([(*row, "x") for row in corpus()], "doc_id long, text string, print string").repartition(4)
    found = sorted((tuple(r) for r in simhash.similar_prints(docs, group_size=group_size).collect()), key=str)
    expected = all_pairs(corpus())
    assert found == expected
    assert len({c for _, _, c in expected}) < len(expected) - 50  # the template's pages are linked


def test_trie_finds_each_near_pair_once():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 150, 3), dtype=np.uint64), axis=2)
    values = np.unique(np.concatenate([(centres[:, None] ^ flips).ravel(), rng.integers(0, 1 << 63, 200, dtype=np.uint64)]))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    found = [pair for a, b in simhash.trie_pairs(values, np.array([[0, len(values)] * 2])) for pair in zip(a.tolist(), b.tolist())]
    assert sorted((min(p), max(p)) for p in found) == list(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))


def test_query_and_empty_table(spark, tmp_path):
    assert simhash.similar_prints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in similar_fingerprints(spark, tables).collect()), key=str) == all_pairs(rows)

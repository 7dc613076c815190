"""Benchmark windows against a plain search, and the size of their index."""

import hashlib
import pickle
import random
import re
import string

import pytest

from ratecraft.llm import queries
from ratecraft.llm.decontamination import WindowIndex, benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return WORD.findall((text or "").translate(lower))


def plain_hits(text, items, width):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        length = min(width, len(item))
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                hit |= {*range(i, i + length)}
                names.add(name or "")
    return len(own), len(hit), sorted(names)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "B", "b", "Ä", "7"]) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))
    items = [(f"i{k}", text(rng.choice([1, 4, 9, 10, 12, 30]))) for k in range(12)]
    items += [("none", None), ("blank", " . "), (None, "lost and found"), items[0], ("i0", "another text of one id")]
    docs = [(k, text(rng.choice([0, 3, 40, 200]))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, items[5][1].upper()), (103, items[5][1].upper()), (104, "Lost, and FOUND!"),
             (105, "x " * 60_000 + (items[3][1]))]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_contaminated_documents_equal_a_plain_search(spark, tables):
    folder, docs, items = tables
    got = {r.doc_id: tuple(r)[1:] for r in queries.contaminated_documents(spark, folder).collect()}
    expected = {}
    for doc, text in docs:
        n_words, n_hit, names = plain_hits(text, items, 10)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        expected[doc] = (n_words, n_hit, len(names), digest, n_hit > 0)
    assert got == expected and any(n_hit for _, n_hit, *_ in expected.values())


def test_large_benchmarks_are_searched_in_blocks(spark, tables):
    folder = tables[0]
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = lambda limit: sorted((r.doc_id, r.n_words, r.spans, r.items) for r in benchmark_hits(
        docs, items, 4, max_index_bytes=limit).collect())
    assert rows(100) == rows(1 << 20)


def test_index_stays_near_the_size_of_its_texts():
    rng = random.Random(1)
    items = [(str(k), " ".join(str(rng.randrange(10 ** 6)) for _ in range(500))) for k in range(200)]
    assert len(pickle.dumps(WindowIndex(items, 10))) < 6 * sum(len(text) for _, text in items)

"""The queries over a folder of tables against plain versions, on rows with nulls, empty texts, ties and copies.

All texts, addresses and numbers are made up for these tests.
"""

import base64
import hashlib
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from ratecraft.llm import queries

KINDS = ("email", "ip", "card", "phone")
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PARTS = ["a.b@example.org", "x@y", "@", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
         "+49 (30) 123456-78", "+1 2", "5", "é", "\n", " ", "-", ".", "word", "token", "+", "()"]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", ", "]) for _ in range(rng.choice([1, 5, 30]))) for _ in range(150)]
    texts += [None, "", None, "", texts[0], texts[0], texts[1] + " ", "long " * 50_000]
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def passes(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_basic_personal_data_equals_the_patterns(spark, folder, documents):
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert len(got) == len(documents)
    totals = dict.fromkeys(KINDS, 0)
    for doc, text in documents:
        spans = sorted((m.start(), KINDS.index(kind), m.end()) for kind in KINDS
                       for m in re.finditer(BASE[kind], text or "") if passes(kind, m.group()))
        spelled = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        row = got[doc]
        assert row.base_sha256 == hashlib.sha256(",".join(spelled).encode()).hexdigest(), text
        assert set(spelled) <= set(row.spans.split(",")) | {""}
        for kind in KINDS:
            count = sum(s.startswith(kind) for s in spelled)
            totals[kind] += count
            assert row[f"n_{kind}"] == count
    assert all(totals.values())


def test_exact_copies_keep_the_largest_id(spark, folder, documents):
    groups = defaultdict(list)
    for doc, text in documents:
        groups[text or ""].append(doc)
    expected = {doc: (max(groups[text or ""]), len(groups[text or ""]), doc == max(groups[text or ""]),
                      hashlib.sha256((text or "").encode()).hexdigest()) for doc, text in documents}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_copies(spark, folder).collect()}
    assert got == expected


def test_token_ids_equal_plain_encoding(spark, folder, documents):
    tokenizer, expected, start = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), {}, 0
    for doc, text in sorted(documents):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_ids(spark, folder).collect()} == expected


def test_shards_hold_every_document_once(spark, folder, documents):
    rows = queries.shuffled_shards(spark, folder).collect()
    size = {doc: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in documents}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == size and len(rows) == len(documents)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == {*range(16)} and all(sorted(x) == [*range(len(x))] for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_page_captures_refer_to_the_smallest_equal_page(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "<p>é</p>", "<p>one</p>", "x" * 200_000]
    pages = [(9 - i, f"http://example.org/{i % 3}", text) for i, text in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for page, _, text in sorted(pages):
        first.setdefault(text or "", page)
    expected = {}
    for page, _, text in pages:
        payload, response = (text or "").encode(), first[text or ""]
        expected[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          *(("response", None) if page == response else ("revisit", response)))
    got = queries.page_captures(spark, str(tmp_path)).collect()
    assert {r.page_id: tuple(r)[1:5] for r in got} == expected and len(got) == len(pages)

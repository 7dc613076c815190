"""Corpus operators against brute force on small invented texts, with odd rows among them."""

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import exact_dedup, near_dedup, pieces, secrets, token_files, toxicity, warc
from ratecraft.llm.decontamination import benchmark_hits, remove_passages
from ratecraft.llm.personal_data import find_spans, personal_data
from ratecraft.llm.sharding import assign_shards, permute, write_shards
from ratecraft.llm.token_files import Encoder, code_lengths, read_token_files, write_token_files
from ratecraft.session import new_run_dir

WORDS = "river stone cloud amber quiet lantern meadow harbour copper violet winter garden".split()
DOCS = "doc_id long, text string, kept string"  # `kept` clashes with a result's column


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def corpus() -> list[tuple]:
    long = sentence(1, 30_000)
    near = sentence(2, 60).split()
    rows = [(1, None, None), (2, "", None), (3, "one", None), (4, "One", "x"), (5, long, None), (6, long, None),
            (7, long + "!", None), (8, " ".join(near), None), (9, " ".join(near[:-2] + ["new", "end"]), None),
            (10, " ".join(near[:30]), None), (11, "é漢 \x00 \t tab\n\nline", None), (11, "é漢 \x00 \t tab\n\nline", None)]
    return rows + [(20 + i, sentence(100 + i // 2, 12 + i % 5), None) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 5)])  # tiny primes make fingerprints collide
def test_exact_copies(docs, primes):
    groups = {}
    for doc, text, _ in corpus():
        groups.setdefault(text or "", []).append(doc)
    expected = sorted((doc, max(own), len(own), doc == max(own), hashlib.sha256(text.encode()).hexdigest())
                      for text, own in groups.items() for doc in own)
    assert sorted(tuple(r) for r in exact_dedup.exact_duplicates(docs, primes=primes).collect()) == expected


def test_fingerprints_combine():
    left, right = b"first part " * 40, b"second part " * 50
    one = lambda raw: int(exact_dedup.fingerprints(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0]) >> 31
    assert exact_dedup.combine(one(left), one(right), len(right)) == one(left + right)


def near_components(rows, width):
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return sorted((doc, len(sets[doc]), label[doc], label[doc] == doc) for doc, _, _ in rows)


@pytest.mark.parametrize("tile_docs", [1_000, 3])  # small tiles make stars span several
def test_near_copies(spark, docs, tile_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCS", tile_docs)
    base, rows = sentence(7, 50).split(), corpus()
    for i in range(14):
        changed = base.copy()
        for k in range(i % 5):
            changed[(7 * i + 11 * k) % 50] = f"edit{i}x{k}"
        rows.append((200 + i, " ".join(changed), None))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), width=2).collect()
    assert sorted(tuple(r) for r in found) == near_components(rows, 2)


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = file.read()
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, rules, end_id=2)
    plain = Tokenizer.from_str(rules)
    start, expected = 0, []
    for doc, text, _ in sorted(corpus(), key=lambda row: row[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, ids))
        start += len(ids)
    found = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect())
    assert found == expected


def test_texts_cut_into_pieces_encode_as_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read(), "<u2")
    assert encoder.cut
    # Texts of random characters, made up for the test: blanks, rare blanks, accents, signs.
    draw = random.Random(3)
    texts = ["".join(draw.choices(" \n\t\r.',5asÉéß×÷中\xa0\u200b-", k=draw.randrange(14))) for _ in range(20_000)]
    assert list(encoder(pa.array(texts))) == encoder._encode(texts)
    assert list(encoder(pa.array([None, "", " a"]))) == encoder._encode(["", "", " a"])


def test_forgotten_pieces_and_blocks_without_text_encode_alike(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read(), "<u2")
    # Made-up words, of which later texts repeat some that were forgotten.
    for n in (0, 40, 80, 20, 120, 0, 60):
        texts = [f"w{i} x{i}, y{i}" for i in range(n, n + 40)]
        assert list(encoder(pa.array(texts))) == encoder._encode(texts)
    assert list(encoder(pa.array([None, ""]))) == [b"", b""]
    assert list(encoder(pa.array([], pa.string()))) == []


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2 ** min(i, 60) for i in range(40)])
    lengths = code_lengths(counts, 8)
    assert lengths.max() <= 8 and sum(2.0 ** -lengths) == 1.0
    assert code_lengths(np.array([5, 1, 1, 2]), 8).tolist() == [1, 3, 3, 2]


def test_shards(docs):
    rows = docs.select("doc_id", F.length("text").alias("size"))
    found = assign_shards(rows, shards=5, seed=3).collect()
    assert sorted(r.doc_id for r in found) == sorted(doc for doc, _, _ in corpus())
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(5)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for n in (1, 2, 3, 1000, 4097):
        assert sorted(permute(np.arange(n), n, 9).tolist()) == list(range(n))


def test_shards_are_written_in_slot_order(spark, docs, tmp_path):
    write_shards(docs, f"{tmp_path}/shards", shards=3, seed=3, file_bytes=500)
    written = spark.read.parquet(f"{tmp_path}/shards")
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, written.select(docs.columns).collect()), key=order) == sorted(corpus(), key=order)
    places = {(r.doc_id, r.shard, r.slot) for r in assign_shards(docs.select("doc_id"), shards=3, seed=3).collect()}
    assert {(r.doc_id, r.shard, r.slot) for r in written.collect()} == places
    for shard in range(3):
        slots = []
        for folder in sorted((tmp_path / "shards" / f"shard={shard}").iterdir(), key=lambda x: int(x.name[5:])):
            file, = folder.glob("*.parquet")
            rows = pq.ParquetFile(file).read().to_pylist()
            slots += [row["slot"] for row in rows]
            assert sum(8 + len((row["text"] or "").encode()) for row in rows[:-1]) < 500
        assert slots == list(range(len(slots)))


def test_benchmark_passages(spark, docs):
    item = " ".join(corpus()[7][1].split()[5:25])
    items = spark.createDataFrame([("b", item.upper()), ("a", "one"), ("c", None), (None, "..."), ("b", item)],
                                  "item_id string, text string")
    whole = {(r.doc_id, r.n_words, tuple(r.spans), tuple(r.items)) for r in benchmark_hits(docs, items).collect()}
    hit = {row[0]: row[2:] for row in whole if row[3]}
    assert hit == {3: ((0, 1), ("a",)), 4: ((0, 1), ("a",)), **{d: ((5, 25), ("b",)) for d in (8, 9, 10)}}
    blocks = benchmark_hits(docs, items, max_index_bytes=100).collect()
    assert {(r.doc_id, r.n_words, tuple(r.spans), tuple(r.items)) for r in blocks} == whole
    assert len(blocks) == len(corpus())
    clean = remove_passages(docs, benchmark_hits(docs, items).dropDuplicates(["doc_id"]))
    assert benchmark_hits(clean, items).filter(F.size("spans") > 0).isEmpty()


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "Write to a.b+c@mail.example.com, 10.0.0.255 or 300.1.1.1; card 4111 1111 1111 1111, +1 (555) 010-9999. " \
           "IBAN GB82 WEST 1234 5698 7654 32. Phone: 030 1234567, order 030 7654321000."
    kinds = [(kind, text[a:b]) for kind, a, b, _ in find_spans(text)]
    assert kinds[:4] == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (555) 010-9999")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds and ("local_phone", "030 1234567") in kinds
    assert find_spans("a" * 200_000 + "@" + "1" * 200_000) == []
    rows = spark.createDataFrame([(1, None), (2, ""), (3, text)], "doc_id long, text string")
    assert {r.doc_id: len(r.found) for r in personal_data(rows).collect()} | {3: 0} == {1: 0, 2: 0, 3: 0}


@pytest.mark.parametrize("after", ["", " BIC WESTGB2L", " EUR 500", " I paid", ", DE", " 2024"])
def test_ibans_end_where_their_country_says(after):
    # Example numbers of the standard, not real accounts.
    for iban in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"):
        text = f"AB12 {iban}{after}"
        assert [text[a:b] for kind, a, b, _ in find_spans(text) if kind == "iban"] == [iban]
    assert not [x for x in find_spans(f"GB83 WEST 1234 5698 7654 32{after}") if x[0] == "iban"]


def test_values_assigned_to_secret_names_are_candidates():
    # Made-up credentials.
    text = 'a=b password=hunter2. {"apiKey": "x y"} monkey=no user=me&pwd=q!7&z=1 token = "0123456789abcdef01" ' \
           "id 0123456789abcdef99 DB_PASSWORD='correct horse battery staple' secret: commit abc1"
    assert [text[a:b] for a, b in secrets.proposed(text)] == [
        "hunter2", "x y", "q!7", "0123456789abcdef01", "0123456789abcdef99", "correct horse battery staple", "commit"]
    assert len(secrets.proposed("=" * 200_000 + "key=" * 50_000)) == 1


def test_dictionary_counts_all_documents(spark, monkeypatch):
    monkeypatch.setattr(secrets, "DICTIONARY_WORDS", 2)
    rows = [("first file",)] * 2_000 + [("Later, later words",)] * 2_500 + [(None,), ("",)]
    for order in (rows, rows[::-1]):
        assert secrets.frequent_words(spark.createDataFrame(order, "text string").coalesce(1)) == ["later", "words"]


def test_segmentations_match_an_exhaustive_search():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = pieces.Segmenter(file.read(), best=4)

    def paths(word):
        if not word:
            return [0.0]
        return [segmenter.pieces[word[:k]][1] + rest for k in range(1, len(word) + 1) if word[:k] in segmenter.pieces
                for rest in paths(word[k:])]

    for text in ("quiet harbour", "a", "xyzzy the"):
        expected = sorted(paths("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert np.allclose([score for score, _ in next(segmenter([text]))], expected)


def test_pieces_decode_to_the_text(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = pieces.encode_pieces(docs, model).select("doc_id", F.explode("segmentations").alias("ids"))
    texts = {doc: text or "" for doc, text, _ in corpus()}
    assert all(r.decoded == texts[r.doc_id] for r in pieces.decode_pieces(rows, model).collect())


def test_toxic_sentences_are_found(spark):
    # "grumbleweed" is an invented insult.
    rows = [(i, f"{sentence(i, 20)}. {'You grumbleweed you' if i % 4 == 0 else sentence(i + 999, 4)}. {sentence(i + 5000, 9)}", int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 300").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert rows[0][1][found[0].worst_start:found[0].worst_end] == "You grumbleweed you"
    assert found[1000].score == found[1001].score == 0 and found[1000].worst_start is None
    assert toxicity.score(table, toxicity.train(table, table.filter("false"))).filter("score > 0").isEmpty()


def test_toxicity_is_learned_in_little_more_memory_than_the_texts_take():
    # "grumbleweed" is an invented insult.
    texts = [f"{sentence(i, 600)}. {'You grumbleweed you' if i % 4 == 0 else 'Hello'}." for i in range(1500)]
    batch = pa.record_batch({"toxic": [int(i % 4 == 0) for i in range(len(texts))], "text": texts})
    tracemalloc.start()
    try:
        model = toxicity.learn([batch])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.features) and peak < 5 * batch.nbytes


def test_long_clean_texts_stay_clean(spark):
    rows = [(i, f"{sentence(i, 20)}. {'You grumbleweed you' if i % 4 == 0 else sentence(i + 999, 4)}. {sentence(i + 5000, 9)}", int(i % 4 == 0))
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table)
    long = " ".join(sentence(i + 20_000, 30) + "." for i in range(20_000))
    found = toxicity.score(spark.createDataFrame([(1, long), (2, f"{long} You grumbleweed you. {long}")], "doc_id long, text string"), model)
    assert {r.doc_id: r.score >= 0.5 for r in found.collect()} == {1: False, 2: True}


def test_secrets_without_findings_or_with_labels_of_one_kind(spark):
    table = spark.createDataFrame([(1, "password=hunter2", "a"), (2, None, None), (3, "plain words", "b")], "doc_id long, text string, source string")
    found = secrets.candidates(table, secrets.frequent_words(table))
    kept = lambda findings: secrets.secrets(found, secrets.train(findings)).count()
    assert kept(found.filter("false").withColumn("is_secret", F.lit(True))) == 0
    assert kept(found.withColumn("is_secret", F.lit(False))) == 0 and kept(found.withColumn("is_secret", F.lit(True))) == 1


def test_special_names_are_encoded_as_the_library_does(spark):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = ["river<|endoftext|> stone", "<|endoftext|>", "river <|endoftext| > stone"]
    plain = [x.ids for x in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    path = new_run_dir(spark, "special-names")
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, tokenizer, end_id=2)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, path).collect()}
    assert found == {i: [*ids, 2] for i, ids in enumerate(plain)} and 50256 in found[0]


def test_local_phones_keep_clear_of_other_spans():
    lines = [f"tel 0171 {100000 + i} card 4111 1111 1111 1111 tel +49 171 {1000000 + i}" for i in range(3000)]
    spans = find_spans("\n".join(lines))  # all numbers are invented
    local = [span for span in spans if span[0] == "local_phone"]
    others = np.array([span[1:3] for span in spans if span[0] != "local_phone"])
    assert len(local) == 3000 and sum(span[0] == "phone" for span in spans) == 3000
    assert not any(((others[:, 0] < end) & (others[:, 1] > start)).any() for _, start, end, _ in local)


def test_archives_and_capture_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "RUN_CAPTURES", 3)
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 4)
    pages = [(i, f"http://www.site{i % 3}.example/{i % 2}\r\n", f"<p>é {i % 5}</p>\r\n\r\nWARC/1.1\r\n") for i in range(18)]
    pages += [(18, None, None), (19, "http://[broken", "")]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, "2024-01-01T00:00:00Z")
    found = warc.typed_ids(warc.capture_index(spark, path), spark.range(1).schema[0].dataType).collect()
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    expected = {(p, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                 None if first[h or ""] == p else first[h or ""]) for p, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == expected
    keys = [(r.url_key, r.captured_at, r.page_id) for r in sorted(found, key=lambda r: (r.key_range, r.position))]
    assert keys == sorted(keys) and len({r.key_range for r in found}) > 1


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(5)
    for n in range(1, 12):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(6))) for _ in range(n)]
        assert list(warc.LoserTree([iter(r) for r in runs], key=lambda x: x)) == sorted(x for r in runs for x in r)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(empty).isEmpty() and near_dedup.near_duplicates(empty).isEmpty()
    assert assign_shards(empty.select("doc_id")).isEmpty() and personal_data(empty).isEmpty()
    assert benchmark_hits(empty, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert warc.capture_index(spark, path).isEmpty()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(empty, f"{path}-tokens", file.read(), end_id=2)
    assert read_token_files(spark, f"{path}-tokens").isEmpty()

"""Tokenizer alignment against plain encoding of whole texts with both libraries."""

import collections
import hashlib
import os

import pytest

from ratecraft.llm import alignment
from ratecraft.llm.queries import aligned_tokens, tokenizer_file

ODD = ["", None, " ", "  ", "a", "a b", "a b", "  a  b \n c\n\n d", "　 x \xa0 y\xa0 z", "▁ a", "a▁b c", "<|endoftext|> hi <s> </s> <unk> <0x41>",
       "漢字 漢字 です \U0001F600 ok \x00 z", "it's we'll  I'd!!  ... ?", "é è́ ñ ", "\t\tx  y", "x\r\n y \x85 z \x1c a ​ b",
       "a" * 3000 + " " + "é " * 200, " lead", "trail  "]


def byte_letters():
    """Letters of byte-level vocabularies: printable bytes stand for themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def plain(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    b_side, a_side = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    letters, out, counts = byte_letters(), [], collections.Counter()
    for doc, text in rows:
        whole = (" " + (text or "")).encode()
        a, b = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
        a_spelled = [bytes(letters[c] for c in a_side.id_to_token(x)) for x in a]
        b_spelled = [bytes([int(b_side.id_to_piece(x)[3:5], 16)]) if b_side.is_byte(x) else b_side.id_to_piece(x).replace("▁", " ").encode()
                     for x in b]
        groups, links, i, k, done_a, done_b = [], [], 0, 0, 0, 0
        if text and b"".join(a_spelled) == whole == b"".join(b_spelled):
            first_a = first_b = 0
            while i < len(a):
                if done_a <= done_b:
                    done_a, i = done_a + len(a_spelled[i]), i + 1
                while done_b < done_a:
                    done_b, k = done_b + len(b_spelled[k]), k + 1
                if done_a == done_b:
                    groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:k])))
                    links.append((a[i - 1], b[k - 1]))
                    first_a, first_b = i, k
        else:
            a = b = []
        counts.update(links)
        out.append((doc, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted(((doc, a, b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
                   for doc, a, b, links, digest in out), key=str)


@pytest.mark.parametrize("radixes,fan_in", [(16, 16), (3, 2)])
def test_odd_texts(spark, monkeypatch, radixes, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    rows = [(i % 15 or None, text) for i, text in enumerate(ODD)]  # ids repeat or are missing
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, row long").repartition(5)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        found = alignment.align_tokens(docs, a.read(), b.read(), radixes=radixes)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(rows)


def test_query_and_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokens(spark, str(tmp_path)).count() == 0
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in aligned_tokens(spark, tables).collect()), key=str) == plain(rows)


def test_runs_merge_to_the_counts_of_all_pairs():
    import numpy as np
    rng = np.random.default_rng(2)
    pairs, docs = rng.integers(0, 40, 5000) << alignment.ID_BITS | rng.integers(0, 9, 5000), rng.integers(0, 30, 5000)
    runs = [run for at in range(0, 5000, 700) for run in alignment.to_runs(pairs[at:at + 700], docs[at:at + 700], 4)]
    merged = [alignment.merge_runs([pairs for radix, pairs, _ in runs if radix == own]) for own in range(4)]
    found = {int(pair): int(n) for part in merged for pair, n in zip(part["pair"], part["count"])}
    assert found == collections.Counter(pairs.tolist())
    assert all((np.diff(part["pair"]) > 0).all() for part in merged)

"""Secrets in texts: patterns propose candidates, a random forest removes the false positives.

A candidate is a run of 16 or more letters, digits and ``+/_-`` that holds a digit, or any other
value that is assigned to a secret's name, such as ``password=...``. A quoted value reaches to the
closing quote, another one to the next blank, bracket, comma, semicolon or ampersand. The forest
sees the candidate's length, its character classes and how often they change, the share that
dictionary words cover, the path of the document, the words before the candidate, and whether it
is assigned to a name such as ``token`` or ``DB_PASSWORD``. It learns from labelled findings.

A null or empty text has no candidates, a null path is an empty one. Repeated rows are scanned
as often as they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ratecraft.session import map_arrow, materialise

TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_DIGIT, _LETTERS = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]{3,}")
_CLASSES = str.maketrans({**{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"},
                          **{c: "0" for c in "0123456789"}, **{c: "-" for c in "+/_-"}})
_CHANGE = re.compile(r"(.)(?!\1)")

# Words that often stand before secrets, and before harmless values that look like them.
SECRET_WORDS = frozenset("token secret password passwd pwd key apikey auth credential credentials private".split())
HARMLESS_WORDS = frozenset("commit sha sha1 sha256 md5 checksum digest hash revision uuid id etag version example sample".split())
TEST_PATHS = re.compile(r"test|example|sample|fixture|mock|doc", re.I)

# The end of a name that holds secrets (password, DB_PASSWORD, "api-key", accessToken), and an assignment to it.
_NAME = (rf"(?:(?<![A-Za-z])(?i:{'|'.join(sorted(SECRET_WORDS))})|(?<=[a-z])(?:{'|'.join(sorted(map(str.title, SECRET_WORDS)))}))"
         r"[\"'\]]*[ \t]*")
_NAME_END, _SIGN = re.compile(_NAME + r"\Z"), re.compile(r"[:=]+>?")
_VALUE = re.compile(r"""[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["'`]?([^\s"'`,;&()<>{}\[\]]+))""")
_ASSIGNMENT = re.compile(_NAME + r"[:=]+>?[ \t]*[\"'`]?\Z")


def proposed(text: str) -> list[tuple[int, int]]:
    """Start and end of all candidates in a text, in order."""
    runs = [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]
    assigned, floor = [], 0
    for sign in _SIGN.finditer(text):
        at = sign.start()
        if at >= floor and _NAME_END.search(text, max(0, at - 40), at) and (value := _VALUE.match(text, sign.end())):
            start, floor = value.span(value.lastindex)
            end = start + len(text[start:floor].rstrip(".:"))
            before = bisect_left(runs, (end,))
            if end > start and not (before and runs[before - 1][1] > start):
                assigned.append((start, end))
    return sorted(runs + assigned)


def features(value: str, before: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate; the last feature is 1 for values assigned to a secret's name."""
    classes, n = value.translate(_CLASSES), len(value)
    words = re.findall(r"\w+", before.lower())[-3:]
    covered = sum(len(w) for w in _LETTERS.findall(value) if w.lower() in dictionary)
    return [float(n), classes.count("0") / n, classes.count("A") / n, classes.count("a") / n,
            len(_CHANGE.findall(classes)) / n, len(set(value)) / n, float(bool(re.fullmatch(r"[0-9a-f]+", value))), covered / n,
            float(before.rstrip(" \"'").endswith(("=", ":"))), float(not SECRET_WORDS.isdisjoint(words)),
            float(not HARMLESS_WORDS.isdisjoint(words)), float(bool(TEST_PATHS.search(path))), float(path.count("/")),
            float(bool(_ASSIGNMENT.search(before)))]


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words that occur in most documents, as a dictionary of ordinary words; of equally frequent ones the first."""
    words = docs.select(
        F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word"))
    top = words.filter("length(word) > 2").groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row.word for row in materialise(top.select("word"), "dictionary").collect()]  # so that no task sends its own list


def candidates(docs: DataFrame, dictionary: list[str], doc_id: str = "doc_id", text: str = "text",
               path: str = "source") -> DataFrame:
    """One row per candidate: document id, ``start`` and ``end`` in characters, ``value`` and ``features``."""
    known = frozenset(dictionary)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            paths = batch.column(2).to_pylist()
            for i, body in enumerate(batch.column(1).to_pylist()):
                for a, b in proposed(body or ""):
                    rows.append((a, b, body[a:b], features(body[a:b], body[max(0, a - 40):a], paths[i] or "", known)))
                    at.append(i)
            start, end, value, vector = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                 pa.array(value, pa.string()), pa.array(vector, pa.list_(pa.float64()))],
                [doc_id, "start", "end", "value", "features"])

    schema = StructType([docs.schema[doc_id], StructField("start", LongType()), StructField("end", LongType()),
                         StructField("value", StringType()), StructField("features", ArrayType(DoubleType()))])
    return map_arrow(docs.select(doc_id, text, F.col(path).cast("string")), propose, schema)


def train(findings: DataFrame, label: str = "is_secret") -> RandomForestClassificationModel | float:
    """Fit the forest to labelled candidates; uses at most ``TRAINING_FINDINGS`` of them, in hashed order.

    Where all labels are alike, or there are none, the result is the score that every candidate gets: 1 or 0.
    """
    rows = (findings.orderBy(F.xxhash64("value", "features")).limit(TRAINING_FINDINGS)
            .select(array_to_vector("features").alias("features"), F.col(label).cast("double").alias("label")))
    # The fit reads its rows many times; written once, the findings are not searched for again.
    rows = materialise(rows, "findings")
    kinds = [row.label for row in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return sum(kinds, 0.0)
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(rows)


def secrets(found: DataFrame, model: RandomForestClassificationModel | float, least: float = 0.5) -> DataFrame:
    """Candidates that the forest holds for secrets, with their ``score`` in place of the features."""
    if isinstance(model, float):
        rated = found.withColumn("score", F.lit(model))
    else:
        rated = model.transform(found.withColumn("features", array_to_vector("features")))
        rated = rated.withColumn("score", vector_to_array("probability")[1])
    return rated.filter(F.col("score") >= least).select(*[c for c in found.columns if c != "features"], "score")

"""Toxicity of documents and of their sentences, learned from document labels alone.

Multiple-instance learning: a sentence's score is a logistic function of its words, and a
document is toxic if any sentence is, so the document's score is the noisy-or of its sentence
scores. The weights maximise the likelihood of the document labels. Afterwards the sentence
scores show where the offending sentences are.

Features are whole words and their first 4 and 5 bytes, which stand for stems in inflected
languages. Only features that tell the labels apart get a weight.

The classifier is fitted in one task on a bounded sample: ``TRAINING_DOCS`` labelled documents in
the order of their hashed ids, and no further ones once ``TRAINING_WORDS`` words are read. Scoring
covers whole texts of all documents.

Each clean sentence adds a little doubt, which would add up in long texts. In a text of more than
``USUAL_SENTENCES`` sentences, the odds that each one is toxic are therefore lowered in proportion: one
sure sentence still marks the text, many vague ones don't.

If the labels used are all of one kind, every document scores 1 or 0 accordingly; without labels
it scores 0. A null or empty text has no sentences and otherwise scores 0. Repeated rows get
equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ratecraft.llm.joins import join_small
from ratecraft.llm.text import ALPHANUMERIC, blocks, hash_spans, scan_words, utf8
from ratecraft.session import map_arrow

TRAINING_DOCS = 12_000
TRAINING_WORDS = 20_000_000
STEMS = (4, 5)
#: A feature gets a weight if it is in so many training documents, and if their share of toxic
#: ones lies so many standard errors from the overall share.
LEAST_DOCS, LEAST_ERRORS = 5, 4.0
STEPS = 300
#: Sentences of a long document; from there on, longer texts need surer sentences.
USUAL_SENTENCES = 200

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


class Sentences(NamedTuple):
    """Hashed features with the sentence of each; document, first and last byte of each sentence."""

    features: np.ndarray
    owner: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


def sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Sentences that hold words; a mark or a line break ends one, and so does a document's end."""
    words = scan_words(data, bounds, ALPHANUMERIC)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    number = np.cumsum(_SENTENCE_END[words.text])[words.starts]
    new = np.ones(len(number), bool)
    new[1:] = (number[1:] != number[:-1]) | (document[1:] != document[:-1])
    first, owner = np.flatnonzero(new), np.cumsum(new) - 1
    features, owners = [words.hashes], [owner]
    for size in STEMS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        features.append(hash_spans(words.text, starts, starts + size))
        owners.append(owner[longer])
    last = np.append(first[1:], len(number))[:len(first)] - 1
    offset = (bounds - bounds[0])[document[first]]
    return Sentences(np.concatenate(features), np.concatenate(owners), document[first],
                     words.starts[first] - offset, words.ends[last] - offset)


class Model:
    """Weights of selected features, looked up by hash, and the bias of a sentence."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[features & np.uint64(len(self.maybe) - 1)] = True

    def known(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Number of each selected feature that occurs, and its sentence."""
        places = np.flatnonzero(self.maybe[found.features & np.uint64(len(self.maybe) - 1)])
        number = np.searchsorted(self.features, found.features[places])
        same = self.features[np.minimum(number, len(self.features) - 1)] == found.features[places] if places.size else places > 0
        return number[same], found.owner[places[same]]

    def logits(self, found: Sentences) -> np.ndarray:
        number, owner = self.known(found)
        return np.bincount(owner, self.weights[number], len(found.document)) + self.bias


class Labelled(NamedTuple):
    """Texts of some documents as bytes with offsets, and whether each is toxic."""

    data: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray


class Counts(NamedTuple):
    """Distinct features in order, with the number of documents and of toxic documents that have each."""

    features: np.ndarray
    docs: np.ndarray
    toxic: np.ndarray


def count_features(found: Sentences, toxic: np.ndarray) -> Counts:
    document = found.document[found.owner]
    order = np.lexsort((document, found.features))
    features, document = found.features[order], document[order]
    new = np.ones(len(order), bool)
    new[1:] = (features[1:] != features[:-1]) | (document[1:] != document[:-1])
    return add_counts([Counts(features[new], np.ones(np.count_nonzero(new)), toxic[document[new]])])


def add_counts(parts: list[Counts]) -> Counts:
    features, docs, toxic = map(np.concatenate, zip(*parts))
    features, number = np.unique(features, return_inverse=True)
    return Counts(features, np.bincount(number, docs, len(features)), np.bincount(number, toxic, len(features)))


def select_features(counts: Counts, share: float) -> np.ndarray:
    """Sorted hashes of the features whose documents differ from the others in their labels."""
    n, excess = counts.docs, counts.toxic - counts.docs * share
    return counts.features[(n >= LEAST_DOCS) & (np.abs(excess) >= LEAST_ERRORS * np.sqrt(n * share * (1 - share)))]


def learn(batches: Iterable[pa.RecordBatch]) -> Model | None:
    """Fit to labels and texts, the two columns of ``batches``; nothing comes of no rows.

    All features of all texts would take many times the memory of the texts. So these are scanned twice,
    first to count the features and then to find the selected ones.
    """
    texts, counts, n_words = [], [], 0
    for batch in batches:
        data, bounds = utf8(batch.column(1))
        toxic = batch.column(0).to_numpy() > 0
        for i, j in blocks(bounds):
            if n_words < TRAINING_WORDS:
                texts.append(Labelled(data, bounds[i:j + 1], toxic[i:j]))
                found = sentences(data, bounds[i:j + 1])
                n_words += len(found.features)
                counts.append(count_features(found, toxic[i:j]))
                if sum(len(part.features) for part in counts[1:]) > len(counts[0].features):
                    counts = [add_counts(counts)]
    return fit(texts, add_counts(counts)) if texts else None


def fit(texts: list[Labelled], counts: Counts) -> Model:
    """Maximise the likelihood of the document labels."""
    toxic = np.concatenate([part.toxic for part in texts])
    share = float(toxic.mean())
    if share in (0.0, 1.0):
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.inf if share else -np.inf)
    features = select_features(counts, share)
    model = Model(features, np.zeros(len(features)), 0.0)
    owners, numbers, documents, n, n_docs = [], [], [], 0, 0
    for part in texts:
        found = sentences(part.data, part.bounds)
        number, owner = model.known(found)
        pairs = np.unique(owner * max(1, len(features)) + number)
        owners.append(pairs // max(1, len(features)) + n)
        numbers.append(pairs % max(1, len(features)))
        documents.append(found.document + n_docs)
        n, n_docs = n + len(found.document), n_docs + len(part.toxic)
    owner, number, document = map(np.concatenate, (owners, numbers, documents))
    weights = np.append(np.zeros(len(features)), np.log(share / max(1.0, n / len(toxic))))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = np.bincount(owner, weights[number], n) + weights[-1]
        doubt = np.bincount(document, np.logaddexp(0, z), len(toxic))  # -log(1 - document score)
        pull = np.where(toxic, -1 / np.expm1(np.clip(doubt, 1e-9, 50)), 1.0)[document] / (1 + np.exp(-z))
        slope = np.append(np.bincount(number, pull[owner], len(features)), pull.sum()) / len(toxic)
        slope[:-1] += 1e-4 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Model(features, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> Model:
    """Fit to ``labels``; rows without a label or a document are left out."""
    sample = (labels.filter(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(TRAINING_DOCS))
    texts = join_small(docs.select(doc_id, text), sample, [doc_id]).select("_label", text)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learn(batches)
        if model:
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                ["features", "weights", "bias"])

    row = map_arrow(texts.repartition(1), fitted, "features binary, weights binary, bias double").first()
    if row is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    return Model(np.frombuffer(row[0], np.uint64), np.frombuffer(row[1]), row[2])


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``score``, and the worst sentence's ``worst_score``, ``worst_start`` and ``worst_end``.

    Places are byte offsets in the UTF-8 text; they are null for a text without words.
    """
    parts = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.bias))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*parts.value)
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            doubt, worst = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            start, end = np.full(batch.num_rows, -1), np.full(batch.num_rows, -1)
            for i, j in blocks(bounds):
                found = sentences(data, bounds[i:j + 1])
                if not len(found.document):
                    continue
                z = model.logits(found)
                length = np.bincount(found.document, minlength=j - i)
                rarer = np.log(np.maximum(length / USUAL_SENTENCES, 1))[found.document]
                doubt[i:j] = np.bincount(found.document, np.logaddexp(0, z - rarer), j - i)
                order = np.lexsort((-found.start, z, found.document))
                last = order[np.append(np.flatnonzero(np.diff(found.document)), len(order) - 1)]
                own = i + found.document[last]
                worst[own], start[own], end[own] = 1 / (1 + np.exp(-z[last])), found.start[last], found.end[last]
            none = start < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(-np.expm1(-doubt)), pa.array(worst), pa.array(start, mask=none),
                 pa.array(end, mask=none)], schema.names)

    schema = StructType([docs.schema[doc_id], StructField("score", DoubleType()), StructField("worst_score", DoubleType()),
                         StructField("worst_start", LongType()), StructField("worst_end", LongType())])
    return map_arrow(docs.select(doc_id, text), rate, schema)

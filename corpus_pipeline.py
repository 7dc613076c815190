"""Cleans a document corpus for training and encodes it, in five stages.

    from corpus_pipeline import run
    encoded = run(spark, "/data/corpus")

The folder holds ``documents.parquet``, ``labels.parquet`` (toxicity labels of some documents) and
``benchmark.parquet``. Each stage reads what the one before it kept, and writes its result to the
folder that ``spark.checkpoint.dir`` names. All but the last return the columns of ``documents``.
Stages drop rows, not ids: where documents share an id or have none, each text is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratecraft.llm import toxicity
from ratecraft.llm.decontamination import benchmark_hits
from ratecraft.llm.exact_dedup import exact_duplicates
from ratecraft.llm.joins import join_small, without
from ratecraft.llm.near_dedup import near_duplicates
from ratecraft.llm.pieces import encode_pieces
from ratecraft.llm.queries import tokenizer_file
from ratecraft.session import materialise


ROW = "_row"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key that sorts as the ids do: the id itself if all have their own, else id and text hash.

    Only rows equal in id and text share a key.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    own = F.col("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        # Hexadecimal digits with the sign bit turned over sort as the numbers do.
        own = F.lpad(F.hex(own.cast("long").bitwiseXOR(F.lit(-2**63))), 16, "0")
    body = F.hex(F.xxhash64(F.coalesce("text", F.lit(""))))
    return docs.withColumn(ROW, F.concat(F.coalesce(own.cast("string"), F.lit("")), F.lit("\0"), body))


def keep_one(rows: DataFrame, found: DataFrame, label: str) -> DataFrame:
    """Rows that ``found`` has as kept; of those that share a key, one."""
    found = materialise(found.select(ROW, "kept"), label)
    repeated = materialise(found.filter("kept").groupBy(ROW).count().filter("count > 1").select(ROW), label)
    dropped = found.filter("NOT kept").select(ROW)
    if repeated.isEmpty():
        return without(rows, dropped, ROW).drop(ROW)
    single = join_small(rows, repeated, [ROW], "left_semi").groupBy(ROW).agg(
        F.min(F.struct(*[c for c in rows.columns if c != ROW])).alias("first")).select("first.*")
    return without(rows, dropped.union(repeated), ROW).drop(ROW).unionByName(single)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that a classifier trained on the labelled ones holds for toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = with_row_key(docs)
    toxic = toxicity.score(rows, model, ROW).filter("score >= 0.5").select(ROW)
    return without(rows, materialise(toxic, "toxic"), ROW).drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    rows = with_row_key(docs)
    return keep_one(rows, exact_duplicates(rows, ROW), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group linked by 80 % of equal five-word shingles."""
    rows = with_row_key(docs)
    return keep_one(rows, near_duplicates(rows, ROW), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    rows = with_row_key(docs)
    hits = benchmark_hits(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), doc_id=ROW)
    return without(rows, materialise(hits.filter(F.size("spans") > 0).select(ROW), "contaminated"), ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of each remaining document (little-endian 32-bit integers): the three best segmentations.

    ``decoded_crc32`` is the checksum of the text that the best one decodes to.
    """
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_pieces(docs, model, best=3, checksum="decoded_crc32")


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("decontamination", drop_contaminated), ("encoding", encode)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

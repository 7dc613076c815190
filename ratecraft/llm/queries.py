"""The corpus operators over a folder of tables, as functions of a session and the folder.

Each function applies its operator to the whole of ``documents.parquet`` or ``pages.parquet``
in that folder and returns one row per document or page, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import toxicity
from ratecraft.llm.alignment import align_tokens
from ratecraft.llm.conversation_repair import find_repairs, repair_digests
from ratecraft.llm.decontamination import benchmark_hits
from ratecraft.llm.exact_dedup import exact_duplicates
from ratecraft.llm.near_dedup import near_duplicates
from ratecraft.llm.personal_data import personal_data
from ratecraft.llm.pieces import encode_pieces
from ratecraft.llm.sharding import assign_shards
from ratecraft.llm.simhash import similar_prints
from ratecraft.llm.token_files import read_token_files, write_token_files
from ratecraft.llm.warc import capture_index, typed_ids, write_archives
from ratecraft.session import materialise, new_run_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def token_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as compressed token ids and reads them back: place, length and checksum of each."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 16 equal shards."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    body = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles are 80 % alike or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=2)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    hits = benchmark_hits(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet"), width=10)
    # Spans don't overlap, so their lengths add up.
    n_hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                        F.lit(0).cast("long"), lambda total, x: total + x)
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels, by hashed id, is held out for testing."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    return toxicity.score(docs, toxicity.train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_score", "worst_start", "worst_end")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    spelled = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("found", lambda x: x.kind.isin("email", "ip", "card", "phone"))
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(spelled(basic), 256).alias("base_sha256"), spelled(F.col("found")).alias("spans"))


def best_segmentations(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Three best piece segmentations of every document, and the text that the best one decodes to."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        model = file.read()
    encoded = encode_pieces(spark.read.parquet(f"{tables}/documents.parquet"), model, best=3, checksum="decoded_crc32")
    best = F.element_at("segmentations", 1)
    return encoded.select("doc_id", (F.octet_length(best) / 4).cast("long").alias("n_pieces"), "scores",
                          F.transform("segmentations", lambda x: F.crc32(x)).alias("ids_crc32"), "decoded_crc32")


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives and indexes the captures read back from them."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    path = new_run_dir(spark, "archives")
    write_archives(pages, path, captured_at="2024-01-01T00:00:00Z")
    return typed_ids(capture_index(spark, path), pages.schema["page_id"].dataType).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "key_range", "position")


def similar_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of every document, and components of those within three differing bits."""
    return similar_prints(spark.read.parquet(f"{tables}/documents.parquet"))


def aligned_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between the byte-level tokens and the pieces of every document."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        model = file.read()
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, model)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of each conversation; ``conversations`` names those without rows too."""
    rows = turns.withColumnRenamed("conv_id", "conversation")
    repairs = find_repairs(rows, conversations.withColumnRenamed("conv_id", "conversation"))
    return repair_digests(rows, materialise(repairs, "repairs")).withColumnRenamed("conversation", "conv_id")

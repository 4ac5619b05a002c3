"""Jobs of (session, tables folder) over the corpus tables.

Each applies one operator to a whole table and returns its figures per row:
ids, positions and checksums instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rulegrove.llm.embedding_dedup import find_near_vectors
from rulegrove.llm.importance import importance
from rulegrove.llm.minhash_dedup import find_near_copies
from rulegrove.llm.mixing import mix_sources
from rulegrove.llm.packing import pack_documents
from rulegrove.llm.secret_scan import KINDS, scan_secrets
from rulegrove.llm.sentence_dedup import drop_repeated_passages
from rulegrove.llm.sharding import shuffle_into_shards
from rulegrove.llm.token_alignment import align_tokens
from rulegrove.llm.topk_search import top_products
from rulegrove.llm.toxicity import fit_toxicity, score_toxicity
from rulegrove.llm.url_filter import judge_urls

N_SHARDS = 16
# Sites by host and start of the path; the longest entry that fits decides.
URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The documents drawn for a mixture in which no source is used more than twice."""
    return mix_sources(read(spark, tables, "documents")).select(
        "doc_id", "source", "tokens", "weight", "pass", "place")


def _held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from labelled documents that aren't held out."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~_held_out(F.col("doc_id"))), read(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest products of every twentieth vector with all others."""
    return top_products(read(spark, tables, "embeddings"), "id % 20 = 0", k=20, scale=64)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read(spark, tables, "documents"), N_SHARDS, "doc_id").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return find_near_vectors(read(spark, tables, "embeddings").select("vec_id", "embedding")).drop("embedding")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which entry."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read(spark, tables, "pages").select("page_id", "url"), rules).drop("url")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = scan_secrets(read(spark, tables, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]],
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read(spark, tables, "documents").select("doc_id", "text"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without passages that a document with a smaller id holds."""
    return drop_repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return find_near_copies(read(spark, tables, "documents"), words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def drawn_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words are like the benchmark's."""
    return importance(read(spark, tables, "documents"), read(spark, tables, "benchmark"), longest=1, percent=10).select(
        "doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    return align_tokens(read(spark, tables, "documents").select("doc_id", "text"))

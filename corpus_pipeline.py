"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables; ``run`` writes every stage's result and starts the
next one from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.jobs import read
from rulegrove.llm.minhash_dedup import drop_near_copies
from rulegrove.llm.mixing import mix_sources
from rulegrove.llm.packing import pack_documents
from rulegrove.llm.secret_scan import redact, scan_secrets
from rulegrove.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that are likelier ordinary than toxic."""
    model = fit_toxicity(docs, read(spark, tables, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, words=5, least_percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets by a mark; documents without any stay as they are."""
    found = scan_secrets(docs)
    text = redact(F.col("text"), F.col("secrets"))
    changed = F.size("secrets") > 0
    return found.withColumns({
        "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars")), "text": text,
    }).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Use every document once or twice, so that small sources gain weight."""
    return mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document's tokens their place in sequences of 4096."""
    return pack_documents(docs, capacity=4096, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = read(spark, tables, "documents")
    with temporary_cuts(spark):
        for _, stage in STAGES[:-1]:
            docs = cut_lineage(stage(spark, docs, tables))
        return cut_lineage(STAGES[-1][1](spark, docs, tables), keep=True)

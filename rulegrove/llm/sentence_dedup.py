"""Removing passages that earlier documents hold already.

Long sentences and runs of a few consecutive ones are hashed and counted over
the whole corpus.  A sentence goes if it, or any run that covers it, occurs
earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded

# A sentence with the white space after it; together they are the whole text.
SENTENCE = r"(?s).+?(?:[.!?]+(?=\s)\s*|\n\s*|\z)"
ADDED = ("n_sentences", "n_removed", "first_seen_in")
# At most FREQUENT runs can each make up more than 1/FREQUENT of all repeated
# ones; the documents that hold such a run are spread over PARTS tasks.
FREQUENT, PARTS = 1000, 64


def sentences(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))


def drop_repeated_passages(docs: DataFrame, run: int = 12, least_chars: int = 60, long_sentence: int = 90,
                           id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove long sentences, and runs of two to ``run`` sentences, that occurred before.

    The first occurrence is the one in the document with the smallest id, and
    there the first.  Runs of fewer than ``least_chars`` characters and single
    sentences of fewer than ``long_sentence`` don't count: short phrases recur
    by chance.  Of a passage that starts or ends inside a sentence, that part
    of a sentence stays.  Sentences end at ``.``, ``!`` or
    ``?`` before white space and at line ends; their case counts, the white
    space around them doesn't.

    Returns every row with its remaining ``text`` (other sentences keep their
    form), ``n_sentences``, ``n_removed``, and ``first_seen_in``, the ids of
    the documents that hold what was removed.  Null texts stay null.  Rows equal in id and
    text are one document, and each returns its result; documents without an
    id come after all others and don't affect each other.  Input columns named
    like an added one are replaced.
    """
    shielded = Shielded(docs)
    spark = docs.sparkSession
    keyed = shielded.frame.withColumn("id", shielded[id_column].cast("long")).withColumn(
        "text_key", F.xxhash64(shielded[text]))
    parts = F.transform(sentences(shielded[text]), lambda s: F.btrim(s, F.lit(" \t\r\n")))
    runs = (
        keyed.select("id", "text_key", parts.alias("parts"))
        .select("id", "text_key", "parts", F.transform("parts", F.length).alias("sizes"))
        .select("id", "text_key", F.explode(_runs(run, least_chars, long_sentence)).alias("run"))
        .select("id", "text_key", "run.*"))
    with temporary_cuts(spark):
        runs = cut_lineage(runs)
        repeated = cut_lineage(runs.groupBy("h", "g").agg(F.count("*").alias("times"), F.min("id").alias("first_id"))
                               .where("times > 1"))
        all_times = repeated.agg(F.sum("times")).first()[0] or 0
        frequent = F.col("times") * FREQUENT > all_times
        part = F.pmod(F.xxhash64("id", "text_key"), F.lit(PARTS)).cast("int")
        spread = (runs.join(F.broadcast(repeated.where(frequent).select("h", "g", F.lit(True).alias("frequent"))),
                            ["h", "g"], "left").withColumn("part", F.when(F.col("frequent"), part).otherwise(0)))
        copies = repeated.withColumn("part", F.explode(F.sequence(
            F.lit(0), F.when(frequent, PARTS - 1).otherwise(0)))).drop("times")
        in_document = Window.partitionBy("id", "text_key", "h", "g").orderBy("at")
        later = (spread.join(copies, ["h", "g", "part"]).withColumn("nth", F.row_number().over(in_document))
                 .where((F.col("nth") > 1) | ~F.coalesce(F.col("id") == F.col("first_id"), F.col("first_id").isNull())))
        marks = cut_lineage(later.groupBy("id", "text_key").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(
                F.sequence("at", F.col("at") + F.col("n") - 1))))).alias("repeated"),
            F.sort_array(F.collect_set("first_id")).alias("seen")), keep=True)

    joined = (keyed.withColumnRenamed("id", "own_id").withColumnRenamed("text_key", "own_key")
              .join(marks, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left")
              .withColumn("sentences", sentences(shielded[text]))
              .withColumn("kept", F.when(F.col("repeated").isNull(), F.col("sentences")).otherwise(
                  _others(F.col("sentences"), F.col("repeated")))))
    cleaned = F.when(F.col("repeated").isNull(), shielded[text]).otherwise(F.array_join("kept", "")).alias(text)
    own = [cleaned if n == text else F.col(f"in_{i}").alias(n) for i, n in enumerate(docs.columns) if n not in ADDED]
    return joined.select(*own, F.size("sentences").alias("n_sentences"),
                         (F.size("sentences") - F.size("kept")).alias("n_removed"),
                         F.coalesce("seen", F.array().cast("array<bigint>")).alias("first_seen_in"))


def _runs(run: int, least_chars: int, long_sentence: int) -> Column:
    """The runs of ``parts`` that count, as (at, n, h, g): first sentence from 0, sentences, hashes.

    A run is left out if both runs that are shorter by one sentence count:
    they repeat wherever it does, and cover the same.
    """
    def counts(at: Column, n: int) -> Column:
        if n == 0:
            return F.lit(False)
        length = sum((F.get("sizes", at + k) for k in range(1, n)), F.get("sizes", at)) + n - 1
        return F.coalesce(length >= (long_sentence if n == 1 else least_chars), F.lit(False))

    def of_length(n: int) -> Column:
        # From four sentences on, a look at the first and last two settles most runs.
        starts = F.filter(F.sequence(F.lit(0), F.size("parts") - 1), lambda at: ~(
            counts(at, min(n - 1, 2)) & counts(at + max(n - 2, 1), min(n - 1, 2))) & counts(at, n) & ~(
            counts(at, n - 1) & counts(at + 1, n - 1)))
        # 96 bits: no two different runs of a corpus are likely to share them.
        return F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(n).alias("n"), F.xxhash64(F.slice("parts", at + 1, F.lit(n))).alias("h"),
            F.hash(F.slice("parts", at + 1, F.lit(n))).alias("g")))

    return F.concat(*map(of_length, range(1, run + 1)))


def _others(parts: Column, repeated: Column) -> Column:
    """The sentences whose numbers (from 0) are not in ``repeated``, which is sorted."""
    after = F.concat(F.array(F.lit(0)), F.transform(repeated, lambda s: s + 1))
    gaps = F.zip_with(after, F.concat(repeated, F.array(F.size(parts))), lambda start, end: F.slice(
        parts, start + 1, end - start))
    return F.flatten(gaps)

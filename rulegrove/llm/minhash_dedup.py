"""Near-duplicate documents by the similarity of their word shingles.

MinHash signatures are banded to find candidates.  A candidate pair's
signatures are compared a batch at a time, and the pair is dropped as soon as
its similarity is, given the matches so far, almost surely below the limit.
Survivors are verified on their full sets of shingles.

A bucket of many similar documents is first compared along a chain, which
joins most of them at a cost that grows with their number.  Only documents of
one bucket that are still apart are then compared with each other, and no more
links leave a comparison than it takes to join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded, hash_bucket
from rulegrove.llm.components import connected_components

# Signature: BANDS bands of BAND_ROWS hashes.  At a similarity of 0.8, a pair
# shares a band with a probability of 0.9996.
BANDS, BAND_ROWS = 20, 5
HASHES = BANDS * BAND_ROWS
# Hashes compared at a time.
BATCH = 20
# Documents of one bucket that a task compares with as many others.
BLOCK_ROWS = 1024
# Words whose hashes each task remembers.
REMEMBERED = 500_000
NO_ID = (1 << 63) - 1

_odd = np.random.default_rng(11).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes.

    A-Z are lower-cased; words are parted by spaces, tabs and line ends.  A
    text with fewer words than a shingle has one shingle of them all, a text
    without words none.
    """

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def hashes(self, text: str | None) -> np.ndarray:
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for word in set(found).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        ids = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        if not len(ids):
            return ids
        size = min(self.words, len(ids))
        shingles = np.full(len(ids) - size + 1, size, np.uint64)
        for i in range(size):
            shingles = mix(shingles * np.uint64(31) + ids[i:len(ids) - size + 1 + i])
        return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        least = np.minimum(least, ((part[:, None] * _odd[None, :]) >> np.uint64(32)).min(axis=0).astype(np.uint32))
    return least


def fewest_matches(least_percent: int, miss: float) -> dict[int, int]:
    """After each batch, the fewest matches with which a pair may still reach the limit.

    With every similarity equally likely beforehand, the chance that it is at
    least t after m matches of n is that of at most m successes in n + 1
    trials of probability t.
    """
    t, out = least_percent / 100, {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out[n] = m
    return out


def may_reach(a: np.ndarray, b: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """Which pairs of signatures survive all batches; later batches see only survivors."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, least in fewest.items():
        matches[alive] += (a[alive, n - BATCH:n] == b[alive, n - BATCH:n]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def similar(a: np.ndarray, b: np.ndarray, least_percent: int) -> bool:
    """Whether two sets of shingles share enough of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= least_percent * (len(a) + len(b) - both)


def _signatures(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint32).reshape(len(packed), HASHES)


def find_near_copies(docs: DataFrame, words: int = 5, least_percent: int = 80, miss: float = 1e-4,
                     id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are similar enough.

    Two documents are linked if their intersection is at least
    ``least_percent`` percent of their union; ``miss`` is the probability with
    which a comparison of signatures may drop such a pair.  Returns one row
    per row of ``docs``: the id, ``text_key`` (a hash that tells texts with
    one id apart), ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, the document's own included) and ``kept`` (true where that
    is its own).

    Texts that are null or hold no words link with nothing.  Equal sets are
    compared once.  Documents without an id link others but lend no id to
    their component; one whose component has no id at all is kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    fewest = fewest_matches(least_percent, miss)
    with temporary_cuts(spark):
        sketches = cut_lineage(texts.mapInPandas(
            _sketch(words), "id long, text_key long, n_shingles long, node binary, signature binary"), keep=True)
        # One row for each different set, with one of its texts.
        nodes = cut_lineage(sketches.where("n_shingles > 0").groupBy("node").agg(
            F.min(F.struct("id", "text_key")).alias("text_of"), F.any_value("signature").alias("signature")))
        banded = nodes.select("node", F.posexplode(F.array(*[
            F.xxhash64(F.lit(b), F.substring("signature", 4 * BAND_ROWS * b + 1, 4 * BAND_ROWS)) for b in range(BANDS)]))
            .alias("band", "bucket"))
        members = cut_lineage(banded.join(
            banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))

        chain = Window.partitionBy("bucket", hash_bucket(3, F.ceil(F.col("n") / BLOCK_ROWS), F.col("node"))).orderBy("node")
        neighbours = cut_lineage(_pairs(members.withColumn("a", F.lag("node").over(chain)).select("a", F.col("node").alias("b"))
                                        .where("a is not null")))
        links = cut_lineage(_verified(_surviving(neighbours, nodes, fewest), nodes, texts, words, least_percent))

        apart = _divided(members, connected_components(links))
        wanted = _texts_of(apart.select("node"), nodes, texts)
        groups = connected_components(links.union(_joined(apart, wanted, nodes, words, least_percent, fewest)))
        first = (nodes.select("node", F.col("text_of.id").alias("id")).join(groups, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        named = cut_lineage(first.join(first.groupBy("component").agg(F.min("id").alias("component_id")), "component")
                            .select("node", "component_id"), keep=True)
    component = F.coalesce("component_id", "id")
    no_id = F.lit(NO_ID)
    return sketches.drop("signature").join(named, "node", "left").select(
        F.nullif("id", no_id).alias(id_column), "text_key", "n_shingles",
        F.nullif(component, no_id).alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one document of each group that ``find_near_copies`` links; columns stay as they are.

    Of rows equal in id and text one is kept, and so are all documents without
    words, but for such repeats.
    """
    found = find_near_copies(docs, id_column=id_column, text=text, **options).where("kept").select(
        F.col(id_column).alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    shielded = Shielded(docs)
    keyed = shielded.frame.withColumn("id", shielded[id_column].cast("long")).withColumn("text_key", F.xxhash64(shielded[text]))
    return (keyed.join(found, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi")
            .dropDuplicates(["id", "text_key"]).select(*shielded.own()))


def _sketch(words: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingler.hashes(text)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles).tobytes()))
            yield pd.concat([batch[["id", "text_key"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_shingles", "node", "signature"])], axis=1)
    return sketch


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Both nodes' values of a column, as ``a_<column>`` and ``b_<column>``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _surviving(pairs: DataFrame, nodes: DataFrame, fewest: dict[int, int]) -> DataFrame:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alive = may_reach(_signatures(batch["a_signature"]), _signatures(batch["b_signature"]), fewest)
                yield batch[["a", "b"]].iloc[alive]
    return _beside(pairs, nodes, "signature").mapInPandas(compare, "a binary, b binary")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, least_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_text"], batch["b_text"]):
                keep.append(similar(shingler.hashes(a), shingler.hashes(b), least_percent))
            yield batch[["a", "b"]][np.array(keep, dtype=bool)]

    pairs = cut_lineage(pairs)
    wanted = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, texts)
    return _beside(pairs, wanted, "text").mapInPandas(verify, "a binary, b binary")


def _texts_of(asked: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each of the nodes that are asked for."""
    rows = asked.distinct().join(nodes, "node").select("node", "text_of.id", "text_of.text_key")
    # Repeated rows have one text: any of them will do.
    return cut_lineage(texts.join(rows, ["id", "text_key"]).dropDuplicates(["node"]).select("node", "text"))


def _divided(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that hold documents of different components."""
    # In a bucket of two, the chain has compared the only pair.
    labelled = (members.where("n > 2").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    divided = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket"))
    return cut_lineage(labelled.join(divided, "bucket"))


def _joined(apart: DataFrame, wanted: DataFrame, nodes: DataFrame, words: int, least_percent: int,
            fewest: dict[int, int]) -> DataFrame:
    """Compare documents of one bucket but different components, block by block.

    A pair is compared in the first bucket that it shares, and only as long as
    no other link of the block has joined its components.
    """
    parts = F.ceil(F.col("n") / BLOCK_ROWS)
    blocks = (apart.join(nodes.select("node", "signature"), "node").join(wanted, "node")
              .withColumn("part", hash_bucket(5, parts, F.col("node")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        signatures, part, band = _signatures(rows["signature"]), rows["part"].to_numpy(), rows["band"].iloc[0]
        label, shingler, found = pd.factorize(rows["component"])[0], Shingler(words), []
        shingles: dict[int, np.ndarray] = {}
        texts = rows["text"].to_numpy()

        def of(i: int) -> np.ndarray:
            if i not in shingles:
                shingles[i] = shingler.hashes(texts[i])
            return shingles[i]

        for i in range(len(rows) - 1):
            others = i + 1 + np.flatnonzero((label[i + 1:] != label[i]) & ((part[i + 1:] != part[i]) | (key[1] == key[2])))
            others = others[may_reach(np.broadcast_to(signatures[i], (len(others), HASHES)), signatures[others], fewest)]
            same = (signatures[others] == signatures[i]).reshape(len(others), BANDS, BAND_ROWS).all(axis=2)
            for j in others[same.argmax(axis=1) == band]:
                if label[j] != label[i] and similar(of(i), of(j), least_percent):
                    found.append((i, j))
                    label[label == label[j]] = label[i]
        first, second = np.array(found, dtype=np.int64).reshape(-1, 2).T
        names = rows["node"].to_numpy()
        return pd.DataFrame({"a": names[first], "b": names[second]})

    return cut_lineage(blocks.applyInPandas(compare, "a binary, b binary"))

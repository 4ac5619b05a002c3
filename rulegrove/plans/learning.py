"""Jobs that bin the archive's examples, rank splits and train the tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.entropy import entropy as entropy_of
from rulegrove.operators import bins as B
from rulegrove.operators import cells as C
from rulegrove.operators import splits as S
from rulegrove.operators.batch_learning import code_columns, codes_as_bins, split_counts
from rulegrove.operators.examples import FEATURE_COLUMNS, build_examples, submission_features
from rulegrove.operators.scoring import cell_map, wrong_counts
from rulegrove.operators.tree import grow_trees
from rulegrove.plans.archive import EXAMPLES_CTE, archive_examples
from rulegrove.session import job_dir
from rulegrove.sources.feed import parse_lines, valid_submissions
from rulegrove.sources.tables import read_bin_ranges

# Bin of the filter report.
FILTER_FEATURE = "rating"
FILTER_BIN = "rating_negative"


def catalog(spark: SparkSession, root: str) -> B.BinCatalog:
    """The bin catalog stored with the tables."""
    return B.BinCatalog.from_table(read_bin_ranges(spark, root))


def _one_group(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(0).alias("_g"))


def binned_examples(spark: SparkSession, root: str, cat: B.BinCatalog | None = None) -> DataFrame:
    cat = cat or catalog(spark, root)
    return B.bin_features(archive_examples(spark, root), cat)


def archive_cells(spark: SparkSession, root: str, cat: B.BinCatalog) -> DataFrame:
    return C.cell_class_counts(binned_examples(spark, root, cat), cat)


def bin_features(spark: SparkSession, root: str) -> DataFrame:
    """Each example's bin per feature (NULL when no bin holds the value)."""
    cat = catalog(spark, root)
    return binned_examples(spark, root, cat).select("image_id", *cat.bin_columns(), "label")


def filter_by_bin(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose rating lies in the rating_negative bin."""
    cat = catalog(spark, root)
    return (B.filter_by_bin(archive_examples(spark, root), cat, FILTER_FEATURE, FILTER_BIN)
            .select("image_id", FILTER_FEATURE, "label"))


def cell_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class counts of every bin cell, empty cells included."""
    cat = catalog(spark, root)
    cells = archive_cells(spark, root, cat)
    return C.complete_cells(cells, cat, _one_group(spark)).select(*cat.bin_columns(), "n0", "n1")


def entropy(spark: SparkSession, root: str) -> DataFrame:
    """Class entropy of all examples (1.0 when there are none)."""
    counts = archive_examples(spark, root).agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    return counts.select("n0", "n1", entropy_of(F.col("n0"), F.col("n1")).alias("entropy"))


def _bin_entropy(spark: SparkSession, root: str, cat: B.BinCatalog) -> DataFrame:
    return S.bin_entropy(archive_cells(spark, root, cat), _one_group(spark), cat)


def bin_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Counts and entropy of every bin of every feature."""
    cat = catalog(spark, root)
    return _bin_entropy(spark, root, cat)


def split_scores(spark: SparkSession, root: str) -> DataFrame:
    """Root split ranking by the unweighted entropy sum."""
    cat = catalog(spark, root)
    return S.split_scores(_bin_entropy(spark, root, cat))


def best_split(spark: SparkSession, root: str) -> DataFrame:
    """Bins of the chosen root feature with their entropies."""
    cat = catalog(spark, root)
    be = _bin_entropy(spark, root, cat)
    return (S.best_split(be, S.split_scores(be))
            .select("feature", "bin_idx", "bin_name", "n0", "n1", "entropy"))


def split_segments(spark: SparkSession, root: str) -> DataFrame:
    """Second level: the best next feature in each bin of the root feature."""
    cat = catalog(spark, root)
    tree = grow_trees(archive_cells(spark, root, cat), _one_group(spark), cat)
    level1 = tree.splits.where(F.col("depth") == 1)
    step = F.get(F.col("path"), 0)
    return level1.select(
        step["feature"].alias("root_feature"), step["bin_idx"].alias("root_bin"),
        "n0", "n1", F.col("best_feature").alias("next_feature"),
        F.col("best_entropy_sum").alias("entropy_sum"))


def majority_class(spark: SparkSession, root: str) -> DataFrame:
    """Majority class of every non-empty bin cell (NULL for empty cells)."""
    cat = catalog(spark, root)
    cells = C.complete_cells(archive_cells(spark, root, cat), cat, _one_group(spark))
    full = cells.dropna(subset=cat.bin_columns())
    return C.majority_class(full).select(*cat.bin_columns(), "majority")


def root_split_of_lines(lines: DataFrame, cat: B.BinCatalog) -> DataFrame:
    """Bins of the feature that a tree over raw feed lines splits on first.

    Lines from text files have no sequence numbers, so among an image's
    oldest lines the one with the largest features counts, and neither the
    files nor their order matter.
    """
    features = submission_features(valid_submissions(parse_lines(lines)))
    examples = build_examples(features, ties=FEATURE_COLUMNS)
    cells = C.cell_class_counts(B.bin_features(examples, cat), cat)
    be = S.bin_entropy(cells, _one_group(lines.sparkSession), cat)
    return (S.best_split(be, S.split_scores(be))
            .select("feature", "bin_idx", "bin_name", "n0", "n1", "entropy"))


def train_tree(spark: SparkSession, root: str, cat: B.BinCatalog):
    """Tree over all examples."""
    return grow_trees(archive_cells(spark, root, cat), _one_group(spark), cat)


def write_rules(leaves: DataFrame, path: str) -> DataFrame:
    """Store rules as a Parquet model table and read them back."""
    leaves.write.mode("overwrite").parquet(path)
    return leaves.sparkSession.read.parquet(path)


def fit_tree(spark: SparkSession, root: str) -> DataFrame:
    """Train the tree on all examples; store and return its leaves."""
    cat = catalog(spark, root)
    leaves = train_tree(spark, root, cat).leaves
    stored = write_rules(leaves, f"{job_dir(spark, 'fit_tree', root)}/rules")
    return stored.select("path", "depth", "n0", "n1", "entropy", "label")


def holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """Train on the 80% share and report the error on the held-out 20%."""
    cat = catalog(spark, root)
    counts = split_counts(archive_examples(spark, root), cat)
    train = counts.where("is_train").select(*codes_as_bins(counts, cat), "n0", "n1")
    tree = grow_trees(train, _one_group(spark), cat)
    leaves = tree.leaves.withColumn("_m", F.lit(0))
    cmap = cell_map(leaves, cat, ["_m"])
    test_counts = counts.where(~F.col("is_train")).select(F.lit(0).alias("_m"), *code_columns(cat), "n0", "n1")
    errs = wrong_counts(test_counts, cmap, cat, ["_m"], ["_m"])
    n_rows = F.col("n0") + F.col("n1")
    sizes = counts.agg(F.coalesce(F.sum(n_rows), F.lit(0)).cast("bigint").alias("n_examples"),
                       F.coalesce(F.sum(F.when(F.col("is_train"), n_rows)), F.lit(0)).cast("bigint")
                       .alias("n_train"))
    n_rules = tree.leaves.agg(F.count(F.lit(1)).alias("n_rules"))
    one = sizes.withColumn("_m", F.lit(0)) \
        .join(n_rules.withColumn("_m", F.lit(0)), "_m") \
        .join(errs.select("_m", "n_wrong"), "_m", "left")
    n_test = F.col("n_examples") - F.col("n_train")
    return one.select(
        "n_examples", "n_train", n_test.alias("n_test"), "n_rules",
        F.coalesce("n_wrong", F.lit(0)).cast("bigint").alias("n_wrong"),
        F.when(n_test > 0, F.coalesce("n_wrong", F.lit(0)) / n_test).alias("error"))


def cell_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The trained tree's prediction for each of the bin cells."""
    cat = catalog(spark, root)
    leaves = train_tree(spark, root, cat).leaves.withColumn("_m", F.lit(0))
    cmap = cell_map(leaves, cat, ["_m"])
    codes = [F.col(f"c_{f.name}").alias(f.bin_column) for f in cat.features]
    real = [F.col(f"c_{f.name}") >= 0 for f in cat.features]
    cond = real[0]
    for c in real[1:]:
        cond = cond & c
    return cmap.where(cond).select(*codes, "prediction", "is_fallback")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Bins come from a lookup in bin_ranges: the smallest
# bin_idx of a range of the feature holding the value.


FEATURE_NAMES = ("number_words_title", "attention", "rating", "engagement")

BIN_LOOKUP_SQL = """(SELECT min(r.bin_idx) FROM bin_ranges r WHERE r.feature = '{f}'
   AND (r.lo IS NULL OR e.{f} >= r.lo) AND (r.hi IS NULL OR e.{f} <= r.hi))"""

# Examples with one bin column per feature.
BINNED_CTE = EXAMPLES_CTE + ", binned AS (SELECT e.*, " + ", ".join(
    BIN_LOOKUP_SQL.format(f=f) + f" AS {f}_bin" for f in FEATURE_NAMES) + " FROM examples e)"

# Distinct bins of the catalog, and examples in long form (one row per feature).
CATALOG_CTE = """, bins AS (
  SELECT b.feature, f.feature_idx, b.bin_idx, b.bin_name
  FROM (SELECT feature, bin_idx, min(bin_name) AS bin_name FROM bin_ranges
        GROUP BY feature, bin_idx) b
  JOIN (SELECT feature, min(feature_idx) AS feature_idx FROM bin_ranges GROUP BY feature) f
    USING (feature)
), long AS (""" + " UNION ALL ".join(
    f"SELECT image_id, label, '{f}' AS feature, {f}_bin AS bin_idx FROM binned"
    for f in FEATURE_NAMES) + ")"

ENTROPY_SQL_EXPR = """(CASE WHEN {n0} + {n1} = 0 THEN 1.0 ELSE
  -(CASE WHEN {n0} > 0 THEN ({n0} / ({n0} + {n1})) * log2({n0} / ({n0} + {n1})) ELSE 0 END
    + CASE WHEN {n1} > 0 THEN ({n1} / ({n0} + {n1})) * log2({n1} / ({n0} + {n1})) ELSE 0 END) END)"""

BIN_FEATURES_SQL = "WITH " + BINNED_CTE + """ SELECT image_id, number_words_title_bin,
  attention_bin, rating_bin, engagement_bin, label FROM binned"""

FILTER_RATING_NEGATIVE_SQL = "WITH " + EXAMPLES_CTE + """ SELECT image_id, rating, label
FROM examples e WHERE EXISTS (SELECT 1 FROM bin_ranges r WHERE r.feature = 'rating'
  AND r.bin_name = 'rating_negative'
  AND (r.lo IS NULL OR e.rating >= r.lo) AND (r.hi IS NULL OR e.rating <= r.hi))"""

_CELLS_CTE = BINNED_CTE + CATALOG_CTE + """, counts AS (
  SELECT number_words_title_bin AS w, attention_bin AS a, rating_bin AS r, engagement_bin AS g,
         count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM binned GROUP BY ALL
), grid AS (
  SELECT w.bin_idx AS w, a.bin_idx AS a, r.bin_idx AS r, g.bin_idx AS g
  FROM (SELECT bin_idx FROM bins WHERE feature = 'number_words_title') w,
       (SELECT bin_idx FROM bins WHERE feature = 'attention') a,
       (SELECT bin_idx FROM bins WHERE feature = 'rating') r,
       (SELECT bin_idx FROM bins WHERE feature = 'engagement') g
), cells AS (
  SELECT grid.w, grid.a, grid.r, grid.g, coalesce(c.n0, 0) AS n0, coalesce(c.n1, 0) AS n1
  FROM grid LEFT JOIN counts c ON c.w = grid.w AND c.a = grid.a AND c.r = grid.r AND c.g = grid.g
)"""

CELL_CLASS_COUNTS_SQL = "WITH " + _CELLS_CTE + """
SELECT w AS number_words_title_bin, a AS attention_bin, r AS rating_bin, g AS engagement_bin, n0, n1
FROM cells
UNION ALL
SELECT w, a, r, g, n0, n1 FROM counts WHERE w IS NULL OR a IS NULL OR r IS NULL OR g IS NULL"""

MAJORITY_CLASS_SQL = "WITH " + _CELLS_CTE + """
SELECT w AS number_words_title_bin, a AS attention_bin, r AS rating_bin, g AS engagement_bin,
  CASE WHEN n0 + n1 = 0 THEN NULL WHEN n1 > n0 THEN 1 ELSE 0 END AS majority FROM cells"""

ENTROPY_OF_ALL_SQL = "WITH " + EXAMPLES_CTE + """, c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM examples)
SELECT n0, n1, """ + ENTROPY_SQL_EXPR.format(n0="n0", n1="n1") + " AS entropy FROM c"

_BIN_ENTROPY_CTE = BINNED_CTE + CATALOG_CTE + """, bin_counts AS (
  SELECT b.feature, b.feature_idx, b.bin_idx, b.bin_name,
         count(l.image_id) FILTER (WHERE l.label = 0) AS n0,
         count(l.image_id) FILTER (WHERE l.label = 1) AS n1
  FROM bins b LEFT JOIN long l ON l.feature = b.feature AND l.bin_idx = b.bin_idx
  GROUP BY ALL
), bin_entropy AS (
  SELECT *, """ + ENTROPY_SQL_EXPR.format(n0="n0", n1="n1") + """ AS entropy FROM bin_counts
), scores AS (
  SELECT feature, feature_idx, sum(entropy) AS entropy_sum, 1.0 - sum(entropy) AS score,
         CAST(row_number() OVER (ORDER BY round(sum(entropy), 9), feature_idx) AS INTEGER) AS rank
  FROM bin_entropy GROUP BY feature, feature_idx
)"""

BIN_ENTROPY_SQL = "WITH " + _BIN_ENTROPY_CTE + " SELECT * FROM bin_entropy"

SPLIT_SCORES_SQL = "WITH " + _BIN_ENTROPY_CTE + " SELECT * FROM scores"

BEST_SPLIT_SQL = "WITH " + _BIN_ENTROPY_CTE + """ SELECT feature, bin_idx, bin_name, n0, n1, entropy
FROM bin_entropy WHERE feature = (SELECT feature FROM scores WHERE rank = 1)"""

# Second level: for each bin of the root feature, the best of the other features.
SPLIT_SEGMENTS_SQL = "WITH " + _BIN_ENTROPY_CTE + """, root AS (
  SELECT feature FROM scores WHERE rank = 1
), root_bins AS (
  SELECT bin_idx AS root_bin FROM bins WHERE feature = (SELECT feature FROM root)
), ex_root AS (
  SELECT image_id, label, bin_idx AS root_bin FROM long WHERE feature = (SELECT feature FROM root)
), segments AS (
  SELECT rb.root_bin, count(er.image_id) FILTER (WHERE er.label = 0) AS n0,
         count(er.image_id) FILTER (WHERE er.label = 1) AS n1
  FROM root_bins rb LEFT JOIN ex_root er ON er.root_bin = rb.root_bin GROUP BY rb.root_bin
), child_counts AS (
  SELECT rb.root_bin, b.feature, b.feature_idx, b.bin_idx,
         count(l.image_id) FILTER (WHERE l.label = 0) AS n0,
         count(l.image_id) FILTER (WHERE l.label = 1) AS n1
  FROM root_bins rb CROSS JOIN bins b
  LEFT JOIN ex_root er ON er.root_bin = rb.root_bin
  LEFT JOIN long l ON l.image_id = er.image_id AND l.feature = b.feature AND l.bin_idx = b.bin_idx
  WHERE b.feature <> (SELECT feature FROM root)
  GROUP BY ALL
), sums AS (
  SELECT root_bin, feature, feature_idx,
         sum(""" + ENTROPY_SQL_EXPR.format(n0="n0", n1="n1") + """) AS entropy_sum
  FROM child_counts GROUP BY ALL
), best AS (
  SELECT root_bin, arg_min(feature, (round(entropy_sum, 9), feature_idx)) AS next_feature,
         arg_min(entropy_sum, (round(entropy_sum, 9), feature_idx)) AS entropy_sum
  FROM sums GROUP BY root_bin
)
SELECT (SELECT feature FROM root) AS root_feature, s.root_bin, s.n0, s.n1, b.next_feature,
       b.entropy_sum
FROM segments s JOIN best b USING (root_bin)"""

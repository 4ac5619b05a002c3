"""The learner as a Spark ML estimator.

``BinnedTreeClassifier.fit`` reduces a DataFrame of examples to per-cell
class counts and grows the learner's multiway tree (or one tree per group);
``BinnedTreeModel.transform`` adds ``prediction`` and ``is_fallback`` columns
with one broadcast join against the model's cell map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.bins import BinCatalog, bin_features
from rulegrove.operators.cells import cell_class_counts
from rulegrove.operators.scoring import cell_map, predict, rule_keys
from rulegrove.operators.tree import grow_trees


class _TreeParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "class column (0 or 1)",
                     typeConverter=TypeConverters.toString)
    groupCols = Param(Params._dummy(), "groupCols", "columns naming one tree per group",
                      typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", groupCols=[])


class BinnedTreeClassifier(Estimator, _TreeParams):
    """Estimator for the learner's multiway tree over a bin catalog."""

    def __init__(self, catalog: BinCatalog, labelCol: str = "label",
                 groupCols: Sequence[str] = ()):
        super().__init__()
        self.catalog = catalog
        self._set(labelCol=labelCol, groupCols=list(groupCols))

    def _fit(self, dataset: DataFrame) -> BinnedTreeModel:
        groups = self.getOrDefault(self.groupCols)
        label = self.getOrDefault(self.labelCol)
        binned = bin_features(dataset.withColumnRenamed(label, "label")
                              if label != "label" else dataset, self.catalog)
        cells = cell_class_counts(binned, self.catalog, groups)
        tree_ids = (dataset.select(*groups).distinct() if groups
                    else dataset.sparkSession.range(1))
        tree = grow_trees(cells, tree_ids, self.catalog, groups)
        model = BinnedTreeModel(self.catalog, tree.leaves.select(
            *groups, "path", "depth", "n0", "n1", "entropy", "label"), groups)
        return self._copyValues(model)


class BinnedTreeModel(Model, _TreeParams):
    """Fitted rules: one row per leaf (path, depth, n0, n1, entropy, label)."""

    def __init__(self, catalog: BinCatalog, rules: DataFrame, groupCols: Sequence[str] = ()):
        super().__init__()
        self.catalog = catalog
        self.rules = rules
        self._set(groupCols=list(groupCols))

    def cell_map(self) -> DataFrame:
        groups = self.getOrDefault(self.groupCols)
        keyed = rule_keys(self.rules, self.catalog)
        if not groups:
            keyed = keyed.withColumn("_m", F.lit(0))
        return cell_map(keyed, self.catalog, groups or ["_m"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        groups = self.getOrDefault(self.groupCols)
        cmap = self.cell_map()
        binned = bin_features(dataset, self.catalog)
        if not groups:
            binned = binned.withColumn("_m", F.lit(0))
        # The map has (trees x cell codes) rows whatever the data size.
        n_trees = self.rules.select(*groups).distinct().count() if groups else 1
        scored = predict(binned, cmap, self.catalog, groups or ["_m"], n_models=n_trees)
        return scored.drop(*self.catalog.bin_columns(), *([] if groups else ["_m"]))

    def save_rules(self, path: str) -> None:
        """Store the rules as a Parquet table."""
        self.rules.write.mode("overwrite").parquet(path)

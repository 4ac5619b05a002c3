"""rulegrove: learn readable decision rules about image reposts with Spark.

The library turns raw submission lines or an archive of typed posts into one
labelled example per image, bins four features with a bin catalog, grows a
multiway decision tree by the unweighted-entropy rule, scores it on held-out
rows and keeps the best tree as new arrival batches come in.

Everything runs as DataFrame plans: a single distributed aggregation reduces
any amount of input to per-cell class counts, and all tree growth and scoring
work on those counts.
"""

from rulegrove.defaults import BATCH_SECONDS, FEATURES, REPOST_THRESHOLD, TRAIN_PERCENT

__all__ = ["BATCH_SECONDS", "FEATURES", "REPOST_THRESHOLD", "TRAIN_PERCENT"]

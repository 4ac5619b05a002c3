"""Learner settings shared by every job."""

# Learning features in their tie-breaking order, and the example column
# each one is read from.
FEATURES = ("number_words_title", "attention", "rating", "engagement")

# An image is class 1 when it was posted at least this many times.
REPOST_THRESHOLD = 2

# Share of each batch's examples used for training; the rest is held out.
TRAIN_PERCENT = 80

# Width of one arrival micro-batch.
BATCH_SECONDS = 240

# Multiplier and modulus of the reproducible holdout order
# h = ((image_id mod M) * A) mod M.
HOLDOUT_HASH_MULTIPLIER = 1103515245
HOLDOUT_HASH_MODULUS = 2147483647

# Split choices compare entropy sums rounded to this many decimals, so that
# float noise cannot reorder features whose sums are equal.
SCORE_DECIMALS = 9

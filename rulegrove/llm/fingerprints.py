"""Fingerprints of documents that tell how much of one is contained in another.

A text's shingles, all its stretches of sixteen bytes, are hashed, and every
hash below a fixed fraction of the range is kept.  The fraction is the same for
all texts, so a large document keeps more hashes than a small one, and
fingerprints can be compared and merged whatever their sizes: that of two
texts together is the union of theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Bytes of a shingle (a power of two), bits of a hash, and the part of all hashes that is kept.
SHINGLE, BITS, ONE_IN = 16, 40, 16
_STEPS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
_LAST = np.uint64(0xFF51AFD7ED558CCD)


def kept_hashes(text: bytes | None) -> np.ndarray:
    """The sorted hashes of a text that lie below the threshold.

    A text shorter than a shingle is one shingle.  If no hash lies below the
    threshold, the smallest one is kept, so that only a text without any
    bytes goes without a fingerprint.
    """
    if not text:
        return np.zeros(0, np.int64)
    h = np.frombuffer(text.ljust(SHINGLE, b"\0"), np.uint8).astype(np.uint64) + np.uint64(1)
    # Stretches of 2, 4, 8 and 16 bytes, each from two of half the length.
    for i, factor in enumerate(_STEPS):
        h = (h[:-(1 << i)] * factor) ^ (h[1 << i:] + (h[1 << i:] >> np.uint64(29)))
    h = ((h ^ (h >> np.uint64(32))) * _LAST) >> np.uint64(64 - BITS)
    kept = h[h < np.uint64((1 << BITS) // ONE_IN)]
    return np.unique(kept if len(kept) else h.min(keepdims=True)).astype(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([kept_hashes(t) for t in texts])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: its kept hashes in order, none for null and empty texts.

    Equal texts have equal fingerprints.  ``array_union`` merges fingerprints.
    """
    return _fingerprint(text.cast("binary"))


def contained(part: Column, whole: Column) -> Column:
    """The estimated share (0 to 1) of one text's shingles that another one has, by their fingerprints.

    Nothing is contained in everything: an empty ``part`` gives 1.
    """
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: nine hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 9, "0")), "")

"""Vectors as packed rows that tasks turn into matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def pack_vectors(df: DataFrame, id_column: str, vector_column: str,
                 change: Callable[[np.ndarray], np.ndarray | None]) -> DataFrame:
    """Rows (id, dim, length, packed) of the usable vectors.

    ``change`` gets a vector in double precision and returns what is stored,
    or None to leave it out.  Null vectors and those holding null or
    non-finite components are left out.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, vector in zip(batch["id"], batch["vector"]):
                if vector is None:
                    continue
                x = np.array(vector, dtype=float)
                if len(x) and np.isfinite(x).all() and (x := change(x)) is not None:
                    rows.append((key, len(x), float(np.sqrt(x @ x)), x.tobytes()))
            if rows:
                yield pd.DataFrame(rows, columns=["id", "dim", "length", "packed"])

    return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .where("id is not null").mapInPandas(pack, "id long, dim int, length double, packed binary"))


def matrix(packed: pd.Series, kind: type = float) -> np.ndarray:
    """The packed rows of one dimension as a matrix."""
    return np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), -1)

"""Constant arrays of structs, built as one SQL expression.

Building a literal with ``F.lit`` / ``F.struct`` costs one call into the JVM
per value; a grid of a few hundred structs is much cheaper as a single
parsed expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return f"CAST({v} AS INT)"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"unsupported literal {v!r}")


def struct_array(names: Sequence[str], rows: Sequence[Sequence]) -> Column:
    """``array(named_struct(...), ...)`` with one struct per row."""
    structs = []
    for row in rows:
        fields = ", ".join(f"'{n}', {_sql_value(v)}" for n, v in zip(names, row))
        structs.append(f"named_struct({fields})")
    return F.expr(f"array({', '.join(structs)})")

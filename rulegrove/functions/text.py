"""Title word counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(title: Column) -> Column:
    """Words of a title as the learner counts them.

    The title is split at every single space (U+0020); empty pieces count,
    except those at the end.  So an empty title has one word, a title of only
    spaces none, and leading or doubled spaces add empty words.  A null title
    counts as empty.  Stays a JVM expression.
    """
    t = F.coalesce(title, F.lit(""))
    body = F.rtrim(t)  # Spark's rtrim removes trailing U+0020 only
    return (F.when(t == "", F.lit(1))
            .when(body == "", F.lit(0))
            .otherwise(F.size(F.split(body, " ", -1)))
            .cast("int"))

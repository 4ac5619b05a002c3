"""Parsing raw submission lines into typed rows.

A line holds 15 comma-separated fields.  Parsing follows the learner's rules:
one space is appended (so trailing empty fields survive); if the line holds
two or more double quotes, everything from the first to the last quote is
removed (a quoted title may contain commas); the rest must split into exactly
15 fields.  Lines that fail are kept with a reason rather than thrown away, so
they can be written to a quarantine table.

Every step is a column expression: the same code parses a static table, a
text file scan or a streaming source, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.numbers import int_or_zero, strict_int
from rulegrove.functions.text import word_count

N_FIELDS = 15

# Rejection reasons, in the order the checks are applied.
REASONS = ("field_count", "bad_key", "bad_number", "sentinel_key")

# Columns of a parsed submission.
SUBMISSION_COLUMNS = ("line_id", "arrived_at", "image_id", "unixtime", "rawtime", "title",
                      "number_words_title", "total_votes", "reddit_id", "subreddit", "score",
                      "number_of_comments", "username")


def _fields_stage(line: Column) -> list[Column]:
    padded = F.concat(line, F.lit(" "))
    return [padded.alias("_l")]


def _split_stage() -> list[Column]:
    padded = F.col("_l")
    n_quotes = F.length(padded) - F.length(F.replace(padded, F.lit('"'), F.lit("")))
    return [F.col("_l"), n_quotes.alias("_nq"), F.instr(padded, '"').alias("_q1"),
            (F.length(padded) - F.instr(F.reverse(padded), '"') + 1).alias("_ql")]


def _field_list_stage() -> list[Column]:
    padded, n_quotes = F.col("_l"), F.col("_nq")
    stripped = F.when(n_quotes >= 2, F.regexp_replace(padded, r'(?s)".*"', "")).otherwise(padded)
    after_quote = padded.substr(F.col("_q1") + 1, F.length(padded))
    return [F.col("_l"), n_quotes, F.col("_q1"), F.col("_ql"),
            F.split(stripped, ",", -1).alias("_f"), after_quote.alias("_aq")]


def _typed_stage() -> dict[str, Column]:
    fields, n_quotes = F.col("_f"), F.col("_nq")

    def field(i: int) -> Column:
        return F.get(fields, i)

    second_q = F.instr(F.col("_aq"), '"')
    word_text = F.when(
        n_quotes >= 1,
        F.when(second_q > 0, F.col("_aq").substr(F.lit(1), second_q - 1)).otherwise(F.col("_aq")),
    ).otherwise(field(3))
    quoted_title = F.col("_l").substr(F.col("_q1") + 1, F.col("_ql") - F.col("_q1") - 1)
    return {
        "_n_fields": F.size(fields),
        "image_id": strict_int(field(0), "bigint"),
        "unixtime": int_or_zero(field(1), "bigint"),
        "rawtime": field(2),
        "title": F.when(n_quotes >= 2, quoted_title).otherwise(field(3)),
        "number_words_title": word_count(word_text),
        "total_votes": int_or_zero(field(4), "int"),
        "reddit_id": field(5),
        "subreddit": field(7),
        "score": int_or_zero(field(10), "int"),
        "number_of_comments": int_or_zero(field(11), "int"),
        "username": field(12),
    }


def _reason() -> Column:
    numbers = ["unixtime", "total_votes", "score", "number_of_comments"]
    bad_number = F.col(numbers[0]).isNull()
    for c in numbers[1:]:
        bad_number = bad_number | F.col(c).isNull()
    return (F.when(F.col("_n_fields") != N_FIELDS, F.lit("field_count"))
            .when(F.col("image_id").isNull(), F.lit("bad_key"))
            .when(bad_number, F.lit("bad_number"))
            .when(F.col("image_id") == -1, F.lit("sentinel_key")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its parsed fields and a ``reason`` (NULL when valid).

    Input columns: ``line_id``, ``arrived_at``, ``line``.  Other input columns
    are carried along.  Parsed fields of rejected rows are meaningless.

    The work is laid out in successive projections (padded line, quote
    positions, field list, typed fields, reason), so the regular expressions
    and the split run once per line however often their results are used.
    """
    keep = [F.col(c) for c in lines.columns]
    staged = lines.select(*keep, *_fields_stage(F.col("line")))
    staged = staged.select(*keep, *_split_stage())
    staged = staged.select(*keep, *_field_list_stage())
    typed = _typed_stage()
    staged = staged.select(*keep, *[c.alias(n) for n, c in typed.items()])
    # The parsed row leaves through a one-row generator.  A later filter on
    # ``reason`` then stays above the parse; otherwise the optimizer would
    # inline the whole parse into the filter, once per reference.
    parsed = F.struct(_reason().alias("reason"),
                      *[F.col(n).alias(n) for n in typed if not n.startswith("_")])
    return staged.select(*keep, F.inline(F.array(parsed)))


def valid_submissions(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that give a submission."""
    extra = [c for c in parsed.columns
             if c not in SUBMISSION_COLUMNS and c not in ("reason", "line")]
    return parsed.where(F.col("reason").isNull()).select(*extra, *SUBMISSION_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that parsing drops, with their reason and raw text."""
    extra = [c for c in parsed.columns
             if c not in SUBMISSION_COLUMNS and c not in ("reason", "line")]
    return (parsed.where(F.col("reason").isNotNull())
            .select(*extra, "line_id", "arrived_at", "reason", "line"))

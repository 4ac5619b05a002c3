"""Finding secrets in texts: known forms, and strings that pass for random.

Known forms (assignments to a password or key, access ids, long hexadecimal
strings) are found by pattern.  Every other long token goes through a battery
of randomness tests for the encoding it seems to be in: uniform use of the
alphabet (chi-squared), runs, and correlation of neighbours.

What passes may still be an ordinary word, path or number.  So each test also
tells how much likelier random characters are to give what it looks at than
ordinary text: the letters used, the runs of one kind of character, and how
vowels and consonants follow each other.  The product of these ratios bounds
the chance that ordinary text looks so random; it falls with a token's length,
and is controlled over the whole corpus by the Benjamini-Hochberg procedure.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Shorter matches are dropped; a run that is too short has no longer match inside it.
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
ASSIGNED_LENGTH = 6
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

# Alphabets of the encodings a token may be in, the narrowest first.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
CHARACTERS = DIGITS + LOWER + UPPER + "+/-_"
ALPHABETS = (
    (r"[0-9]+", DIGITS), (r"[0-9a-f]+", DIGITS + LOWER[:6]), (r"[0-9A-F]+", DIGITS + UPPER[:6]),
    (r"[a-z]+", LOWER), (r"[A-Z]+", UPPER), (r"[A-Z2-7]+", UPPER + "234567"),
    (r"[0-9a-z]+", DIGITS + LOWER), (r"[0-9A-Z]+", DIGITS + UPPER), (r"[A-Za-z]+", LOWER + UPPER),
    (r"[A-Za-z0-9]+", DIGITS + LOWER + UPPER), (r"[A-Za-z0-9+/]+", DIGITS + LOWER + UPPER + "+/"), (r".+", CHARACTERS),
)
# Standard deviations from its mean within which each test of randomness must lie.
PASS_WITHIN = 4.0
# Ordinary text: percent of each letter from a to z in English.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
VOWELS = "aeiouy"
# In words, paths and names: chances that a small letter, capital, digit or other
# character follows each of these, and starts a token; and that a vowel follows a
# consonant, a vowel or no letter.
FOLLOWS = ((0.90, 0.03, 0.03, 0.04), (0.25, 0.70, 0.02, 0.03), (0.03, 0.02, 0.90, 0.05), (0.60, 0.15, 0.15, 0.10))
STARTS = (0.6, 0.2, 0.1, 0.1)
VOWEL_AFTER = (0.55, 0.15, 0.42)
# Evidence is counted in steps of a tenth of a decimal digit, up to 60 digits.
EVIDENCE_STEPS, MOST_EVIDENCE = 10, 600


def scan_secrets(docs: DataFrame, false_discoveries: float = 0.01, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: array of (start, end, kind), in order.

    Positions count code points from 0, the end is exclusive.  ``kind`` is
    ``assign``, ``access``, ``hex`` or ``random``; spans of different kinds
    may overlap, but a random one lies outside all others.  At most the share
    ``false_discoveries`` of the random ones is expected to be ordinary text.
    Null and empty texts have none; repeated rows are scanned like others,
    and an input column named ``secrets`` is replaced.
    """
    least = _evidence_needed(docs.select(F.explode(random_tokens(F.col(text))).alias("token")), false_discoveries)
    base = F.array_sort(F.concat(*[known_spans(F.col(text), kind) for kind in KINDS[:3]]))

    def with_random(spans: Column) -> Column:
        found = F.filter(random_tokens(F.col(text)), lambda t: (t["evidence"] >= least) & ~F.exists(
            spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
        added = F.transform(found, lambda t: _span(t["start"], t["end"], 3))
        return F.array_sort(F.concat(spans, added))

    spans = F.transform(F.array(base), with_random)[0]
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"))))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every found secret replaced by ``mark``; overlapping ones by a single mark."""
    def step(s: Column, span: Column) -> Column:
        fresh = span["start"] >= s["at"]
        gap = F.substring(text, s["at"] + 1, span["start"] - s["at"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(s["out"], gap, F.lit(mark))).otherwise(s["out"]).alias("out"))
    cut = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                      lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)


def known_spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of one known form."""
    pattern = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}[kind]
    hits = _matches(text, pattern, value_group=2 if kind == "assign" else 0)
    if kind == "assign":
        hits = F.filter(hits, lambda h: F.length(h["value"]) >= ASSIGNED_LENGTH)
    return F.transform(hits, lambda h: _span(h["start"], h["end"], KINDS.index(kind)))


def _span(start: Column, end: Column, rank: int) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))


def _matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All matches as (start, end, value); texts without one pay for a single search.

    The pattern is searched together with the text before each match, so that
    the lengths of both give the positions; the last piece is the remainder.
    """
    pieces = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(F.regexp_extract_all(text, pieces, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, pieces, F.lit(2)).alias("hit"),
                         F.regexp_extract_all(text, pieces, F.lit(2 + value_group)).alias("value"))

    def step(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["hit"] != "", F.concat(s["found"], found))
                        .otherwise(s["found"]).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def random_tokens(text: Column) -> Column:
    """All long tokens, as (start, end, evidence).

    ``evidence`` is minus the decimal logarithm, in steps of a tenth, of the
    chance that ordinary text looks as random as the token; 0 for a token that
    fails a test of randomness.
    """
    return F.transform(_matches(text, TOKEN), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), _evidence(F.rtrim(t["value"], F.lit("="))).alias("evidence")))


def _evidence(token: Column) -> Column:
    """Evidence against ordinary text, 0 for a token that fails a test of randomness."""
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(token.rlike(f"^{pattern}$"), F.lit(letters)).otherwise(alphabet)
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    facts = F.struct(
        F.transform(chars, lambda c: F.position(c, alphabet).cast("double")).alias("v"),
        F.length(token).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"),
        F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(
            F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))).alias("squares"),
        F.transform(chars, lambda c: F.position(c, F.lit(CHARACTERS)) - 1).alias("c"))
    return F.transform(F.array(facts), _judge)[0]


def _judge(f: Column) -> Column:
    n, k, v = f["n"], f["k"], f["v"]
    uniform = (k / n * f["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v)), lambda a, b: F.struct(
        a.alias("a"), b.alias("b")))
    high = total(F.transform(v, lambda x: (x > k / 2).cast("double")))
    runs = 1 + total(F.transform(pairs, lambda p: ((p["a"] > k / 2) != (p["b"] > k / 2)).cast("double")))
    expected = 2 * high * (n - high) / n + 1
    runs_off = (runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
    middle = (k + 1) / 2
    serial = (total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
              / F.greatest(total(F.transform(v, lambda x: (x - middle) * (x - middle))), F.lit(1e-9)) * F.sqrt(n))
    passes = (F.abs(uniform) <= PASS_WITHIN) & (F.abs(runs_off) <= PASS_WITHIN) & (F.abs(serial) <= PASS_WITHIN)

    # What random characters are likelier to give than ordinary text, in decimal digits.
    kinds, letters, starts, follows = (F.lit(x) for x in _ordinary_text())
    kind = F.transform(f["c"], lambda c: F.get(kinds, c))
    ordinary = (total(F.transform(f["c"], lambda c: F.get(letters, c))) + F.get(starts, F.get(kind, 0))
                + total(F.zip_with(F.slice(kind, 1, F.size(kind) - 1), F.slice(kind, 2, F.size(kind)),
                                   lambda a, b: F.get(follows, a * 6 + b))))
    digits = F.greatest(-n * F.log10(k) - ordinary, F.lit(0.0))
    return F.when(passes, F.least(F.floor(digits * EVIDENCE_STEPS), F.lit(MOST_EVIDENCE))).otherwise(0).cast("int")


def _ordinary_text() -> tuple[list[int], list[float], list[float], list[float]]:
    """Ordinary text as tables of decimal logarithms.

    Every character of ``CHARACTERS`` has a kind (small vowel, small consonant,
    capital vowel, capital consonant, digit, other) and a share among its kind;
    then follow the chances of each kind at the start and after each kind.
    """
    vowels = sum(LETTERS[LOWER.index(v)] for v in VOWELS)
    kinds, shares = [], []
    for c in CHARACTERS:
        if c.isalpha():
            vowel = c.lower() in VOWELS
            kinds.append(2 * c.isupper() + (not vowel))
            shares.append(LETTERS[LOWER.index(c.lower())] / (vowels if vowel else sum(LETTERS) - vowels))
        else:
            kinds.append(4 if c in DIGITS else 5)
            shares.append(1 / 10 if c in DIGITS else 1 / 4)

    def next_kinds(group: tuple[float, ...], vowel: float) -> list[float]:
        small, capital, digit, other = group
        return [math.log10(p) for p in (small * vowel, small * (1 - vowel), capital * vowel, capital * (1 - vowel), digit, other)]

    after = [(0, 1), (0, 0), (1, 1), (1, 0), (2, 2), (3, 2)]
    return (kinds, [math.log10(p) for p in shares], next_kinds(STARTS, VOWEL_AFTER[2]),
            [p for group, before in after for p in next_kinds(FOLLOWS[group], VOWEL_AFTER[before])])


def _evidence_needed(tokens: DataFrame, false_discoveries: float) -> int:
    """The least evidence at which the expected share of ordinary tokens stays within the limit.

    Spark counts tokens per step of evidence; those at most 601 counts are
    all that the procedure needs.
    """
    counts = dict(tokens.groupBy("token.evidence").count().collect())
    tested, above, needed = sum(counts.values()), 0, MOST_EVIDENCE + 1
    for evidence in sorted(counts, reverse=True):
        above += counts[evidence]
        if tested * 10 ** (-evidence / EVIDENCE_STEPS) <= false_discoveries * above:
            needed = evidence
    return needed

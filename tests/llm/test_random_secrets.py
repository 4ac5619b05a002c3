"""Random keys among many ordinary paths; all keys and paths are made up for the test."""

from __future__ import annotations

import random

from rulegrove.llm.secret_scan import DIGITS, LOWER, UPPER, scan_secrets

WORDS = """time year people child world school state family student group country problem place company system program
question government number night water room mother money story fact month study business issue side house service friend
father power hour game member city community president team minute idea body information parent level office health person
history party result change morning reason research teacher force education content articles images static assets download
archive profile settings summer strength rhythm crypt http index html json query next""".split()
ENCODINGS = {"base64": DIGITS + LOWER + UPPER + "+/", "capital hex": DIGITS + "ABCDEF", "small and digits": DIGITS + LOWER,
             "base32": UPPER + "234567", "letters": LOWER + UPPER, "small": LOWER, "capitals": UPPER}


def path(rng: random.Random) -> str:
    out = rng.choice(WORDS)
    while len(out) < 20 + rng.random() * 30:
        word = rng.choice(WORDS)
        out += rng.choice("/-_/") + (word.capitalize() if rng.random() < 0.2 else word)
        if rng.random() < 0.15:
            out += f"-{rng.randint(1, 10 ** rng.randint(1, 6))}"
    return out


def test_random_keys_of_every_alphabet_are_found_among_paths(spark):
    rng = random.Random(8)
    rows = [("path", f"see {path(rng)} there") for _ in range(20_000)]
    rows += [(name, f"it is {''.join(rng.choices(letters, k=32))} .") for name, letters in ENCODINGS.items() for _ in range(200)]
    found = scan_secrets(spark.createDataFrame(rows, "kind string, text string").repartition(8))
    hits = dict(found.where("exists(secrets, s -> s.kind in ('random', 'hex'))").groupBy("kind").count().collect())
    assert all(hits.get(name, 0) >= 180 for name in ENCODINGS), hits
    assert hits.get("path", 0) <= 0.01 * sum(hits.values()), hits
    whole = found.where("kind = 'letters' and size(secrets) = 1").selectExpr("secrets[0].start", "secrets[0].end").distinct()
    assert [tuple(r) for r in whole.collect()] == [(6, 38)]


def test_no_rows_and_replaced_columns(spark):
    assert scan_secrets(spark.createDataFrame([], "text string")).count() == 0
    found = scan_secrets(spark.createDataFrame([("a b", "mine")], "text string, secrets string"))
    assert found.columns == ["text", "secrets"] and found.first()["secrets"] == []

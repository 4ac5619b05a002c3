"""Champion fold, holdout sizes, word counts and line parsing on small built inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rulegrove.functions.text import word_count
from rulegrove.operators.champion import select_champion
from rulegrove.operators.holdout import holdout_split, split_sizes
from rulegrove.sources.feed import parse_lines


def sequential_champion(batches, wrong, n_test, initial=None):
    """Visit batches one by one, as the streaming learner does."""
    champ = initial
    out = {}
    for b in batches:
        own = wrong[(b, b)]
        if champ is None:
            out[b] = (own / n_test[b], None, b, True)
            champ = b
            continue
        c_err = wrong[(champ, b)]
        promoted = own < c_err
        if promoted:
            champ = b
        out[b] = (own / n_test[b], c_err / n_test[b], champ, promoted)
    return out


@pytest.mark.parametrize("seed,initial", [(1, None), (2, None), (3, -5)])
def test_champion_matches_sequential_fold(spark, seed, initial):
    rng = random.Random(seed)
    batches = sorted(rng.sample(range(100, 400), 40))
    n_test = {b: rng.randint(1, 6) for b in batches}
    trees = batches + ([initial] if initial is not None else [])
    wrong = {(m, b): rng.randint(0, n_test[b]) for b in batches for m in trees if m <= b}
    pairs = spark.createDataFrame([(m, b, w) for (m, b), w in wrong.items()],
                                  "m long, b long, n_wrong long")
    tests = spark.createDataFrame(list(n_test.items()), "b long, n_test long")
    got = {r["batch_id"]: (r["error"], r["champion_error"], r["champion_batch_id"], r["promoted"])
           for r in select_champion(pairs, tests, initial=initial).collect()}
    assert got == sequential_champion(batches, wrong, n_test, initial)


@pytest.mark.parametrize("n,train,test", [(1, 0, 1), (2, 1, 1), (5, 4, 1), (194, 155, 39)])
def test_split_sizes(spark, n, train, test):
    assert split_sizes(n) == (train, test)
    ids = random.Random(n).sample(range(-10**12, 10**12), n)
    df = spark.createDataFrame([(0, i) for i in ids], "g long, image_id long")
    out = holdout_split(df, ["g"]).collect()
    assert sum(r["is_train"] for r in out) == train
    assert sorted(r["pos"] for r in out) == list(range(1, n + 1))
    # Order: hash first, then id; the hash is non-negative.
    h = {i: ((i % 2147483647) * 1103515245) % 2147483647 for i in ids}
    expected = sorted(ids, key=lambda i: (h[i], i))
    assert [r["image_id"] for r in sorted(out, key=lambda r: r["pos"])] == expected


def test_word_count_follows_single_space_splitting(spark):
    titles = ["", " ", "   ", "a", "a b", " a  b ", "a\tb", "tab\t", None, "x  ", "  x"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(word_count(F.col("t"))).collect()]
    assert got == [1, 0, 0, 1, 2, 4, 1, 1, 1, 1, 3]


# Lines made up for the test: one per parsing rule.
LINES = [
    ("1,100,t,one two three four,500,r,0,s,0,0,-1,0,u,,", None, 4, "one two three four"),
    ('2,100,t,"one, two three",501,r,0,s,0,0,0,50,,,', None, 3, "one, two three"),
    ("3,,t,,,r,0,s,0,0,,,u,,", None, 1, ""),
    ('4,100,t,"He said ""hi"" twice",1,r,0,s,0,0,1,1,u,,', None, 2, 'He said ""hi"" twice'),
    ("5,100,t, a  b ,1,r,0,s,0,0,1,1,u,,", None, 4, " a  b "),
    ("6,100,t,   ,1,r,0,s,0,0,1,1,u,,", None, 0, "   "),
    ('7,100,t,a 12" long ruler,1,r,0,s,0,0,1,1,u,,', None, 3, 'a 12" long ruler'),
    ("8,100,t,short row,1,r,0,s,0,0,1,1,u", "field_count", None, None),
    ("9,100,t,bare, comma,1,r,0,s,0,0,1,1,u,,", "field_count", None, None),
    ('10,100,t,"a b",1,r,0,"s",0,0,1,1,u,,', "field_count", None, None),
    ("-1,100,t,sentinel,1,r,0,s,0,0,1,1,u,,", "sentinel_key", None, None),
    ("12,100,t,bad number,x,r,0,s,0,0,1,1,u,,", "bad_number", None, None),
    (",100,t,no id,1,r,0,s,0,0,1,1,u,,", "bad_key", None, None),
    ("14,100,t,padded, 5,r,0,s,0,0,1,1,u,,", "bad_number", None, None),
    ("15,100,t,spaced,1,r,0,s,0,0, 5,1,u,,", "bad_number", None, None),
    ("16,100,t,plus,+7,r,0,s,0,0,1,1,u,,", None, 1, "plus"),
    ("17,100,t,big,99999999999,r,0,s,0,0,1,1,u,,", "bad_number", None, None),
    ("", "field_count", None, None),
    ("18,100,t,cr,1,r,0,s,0,0,1,1,u,,\r", None, 1, "cr"),
    ("-1,x,t,both,1,r,0,s,0,0,1,1,u,,", "bad_number", None, None),
]


def test_parse_lines(spark):
    rows = [(i, None, line) for i, (line, *_) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, arrived_at timestamp, line string")
    got = {r["line_id"]: r for r in parse_lines(df).collect()}
    for i, (line, reason, words, title) in enumerate(LINES):
        r = got[i]
        assert r["reason"] == reason, line
        if reason is None:
            assert r["number_words_title"] == words, line
            assert r["title"] == title, line
    assert got[2]["unixtime"] == 0 and got[2]["total_votes"] == 0
    assert got[0]["score"] == -1 and got[15]["total_votes"] == 7


def test_text_files_parse_like_the_table(spark, tmp_path):
    path = tmp_path / "lines.txt"
    usable = [line for line, *_ in LINES if "\r" not in line]
    path.write_text("\n".join(usable) + "\n", encoding="utf-8")
    from rulegrove.sources.tables import read_feed_text
    parsed = parse_lines(read_feed_text(spark, str(path)))
    got = sorted((r["reason"] or "") for r in parsed.collect())
    expected = sorted((reason or "") for line, reason, *_ in LINES if "\r" not in line)
    assert got == expected

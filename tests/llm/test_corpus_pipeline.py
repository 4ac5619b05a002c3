"""The corpus pipeline's result holds what training needs."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline


def test_packed_documents_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    texts = {1: "A short text.", 2: "word " * 5000, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    name, pack = corpus_pipeline.STAGES[-1]
    found = pack(spark, docs, "").toPandas().sort_values("piece")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert name == "packing"
    for doc_id, text in texts.items():
        ids = np.concatenate(list(found.loc[found["doc_id"] == doc_id, "ids"]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_whole_run_on_small_texts(spark, tmp_path):
    """Toxic texts and copies go, the secret is replaced, all else is packed.  The texts and the key are made up."""
    from tokenizers import Tokenizer

    rng = np.random.default_rng(9)
    common = [f"{a}{b}" for a in "bdfgklmnpr" for b in ("a", "e", "i", "o", "u", "an", "en", "in", "on", "un")]
    texts = {i: " ".join([*rng.choice(common, 30), *["vileword", "meanword"] * (i % 4 == 0), *rng.choice(common, 30)])
             for i in range(400)}
    copy, secret = 401, 402
    texts[copy] = texts[1]
    texts[secret] = f"{texts[2][::-1]} password = hunter2hunter2"
    docs = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(found["doc_id"]) == {i for i in texts if i % 4 or i > 400} - {copy}
    assert found.groupby("sequence_id")["length"].sum().max() <= 4096
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    clean = tokenizer.decode(list(found.loc[found["doc_id"] == secret, "ids"].iloc[0]))
    assert "secret" in clean and "hunter" not in clean

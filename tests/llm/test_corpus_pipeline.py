import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripkit.llm.packing import word_tokenizer

KIND = "doc_id long, text string, lang string, source string, n_chars int, score double, key string"
PROSE = "The river runs past the old mill and the children watch boats from the bridge, while number {} of the market stalls opens in the morning sun. Bread is sold there."


@pytest.fixture
def stored(spark, scratch_dir):
    """Store made-up (doc_id, text, source) rows as the stages get them, and read them back."""

    def store(rows):
        full = [(i, text, "en", source, len(text or ""), 0.1, "k") for i, text, source in rows]
        folder = f"{scratch_dir}/documents-{len(rows)}"
        spark.createDataFrame(full, KIND).repartition(3).write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    return store


def test_stages_keep_the_columns_and_the_last_packs(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.keep(stage(spark, docs, sf_odd))
        assert docs.columns == columns
        assert docs.count() > before / 2, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_odd)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_low_quality_goes_and_prose_stays(spark, stored, scratch_dir):
    good = [(i, PROSE.format(i), "web") for i in range(60)]
    bad = [(100 + i, f"$$$ {i} >>> CLICK {i * 7} !!! 00{i} ### " * 4, "web") for i in range(60)]
    labels = [(i, int(i < 100), 0) for i, _, _ in good + bad if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{scratch_dir}/labels.parquet")
    odd = [(None, bad[0][1], "web"), (3, bad[0][1], None)]  # without an id; with the id of a good text
    kept = corpus_pipeline.drop_low_quality(spark, stored(good + bad + odd), scratch_dir).collect()
    assert sorted(r.text for r in kept) == sorted(text for _, text, _ in good + odd)


def test_one_document_of_each_group_stays_whatever_the_ids(spark, stored):
    texts = [" ".join(f"{word}{k}" for word in PROSE.split()) for k in range(4)]
    rows = [(3, texts[0], "a"), (5, texts[0], "b"), (5, texts[1], "a"), (5, texts[1], "a"), (None, texts[2], None), (None, texts[2] + " more", "c"), (7, texts[3], "a"), (8, None, "a"), (9, "", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, stored(rows), "").collect()
    assert sorted((r.text or "").removesuffix(" more") for r in kept) == sorted([*texts, "", ""])


def test_secrets_are_redacted_and_other_texts_stay(spark, stored):
    # A made-up credential.
    rows = [(1, "password = Zq81xkWm3PvT tail", "a"), (2, PROSE, "a"), (3, None, "a")]
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_secrets(spark, stored(rows), "").collect()}
    assert "Zq81xkWm3PvT" not in found[1][0] and found[1][0].endswith(" tail") and found[1][1] == len(found[1][0])
    assert found[2] == (PROSE, len(PROSE)) and found[3] == (None, 0)


def test_sources_reach_their_targets(spark, stored):
    rows = [(k, "word " * 20, source) for k, source in enumerate(["a"] * 100 + ["b"] * 100 + ["c"] * 10)]
    taken = {r.source: r["count"] for r in corpus_pipeline.mix_sources(spark, stored(rows), "").groupBy("source").count().collect()}
    # Of 210 documents c may give 30; a and b share the other 180 by 1 to 2.
    assert taken["c"] == 30 and abs(taken["a"] - 60) <= 2 and abs(taken["b"] - 120) <= 2


def test_packed_ids_are_those_of_the_texts_and_copies_lie_in_different_batches(spark, stored):
    long = " ".join(PROSE.format(k) for k in range(400))
    rows = [(k, text, "a") for k, text in enumerate([long] * 12 + [PROSE, "", None])]
    tokenizer = Tokenizer.from_file(word_tokenizer())
    packed = corpus_pipeline.pack_sequences(spark, stored(rows), "").collect()
    for doc_id, text, _ in rows:
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    whole = [r for r in packed if r.length == 2048]
    batches = len({r.batch for r in whole})
    assert batches == -(-len(whole) * 2048 // 65_536)
    in_order = [r.batch for r in sorted(whole, key=lambda r: r.sequence_id)]
    assert all(a != b for a, b in zip(in_order, in_order[1:], strict=False))

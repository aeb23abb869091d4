"""Secrets, quality, shards and packing."""

import base64
import hashlib
import os
import random
import re
import string
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tripkit.llm.packing import pack, word_tokenizer
from tripkit.llm.quality_model import document_quality, quality_scores
from tripkit.llm.secret_scan import find_secrets, known_forms, random_tokens, redact
from tripkit.llm.sharding import add_slots, assign_shard, even_tree, with_new_region


def test_secrets_are_found_and_redacted(make_documents, odd_rows):
    # All credentials here are made up for the test.
    draw = random.Random(4)
    key = base64.b64encode(draw.randbytes(30)).decode().replace("+", "a").replace("/", "b")
    text = prose(3, 80)
    rows = [
        (100, "été API_KEY = 'abcd1234' end"),
        (101, "password: short7x token=12345678"),
        (102, "id AKIAABCDEFGHIJKL and AKIASHORT"),
        (103, f"sum {'0a' * 16} {'f' * 31}"),
        (104, f"{text} {key} {text}"),
    ]
    docs = make_documents(rows + odd_rows)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found[100] == [(4, 23, "assign")]
    assert found[101] == [(18, 32, "assign")]
    assert found[102] == [(3, 19, "access")]
    assert found[103] == [(4, 36, "hex")]
    assert found[104] == [(len(text) + 1, len(text) + 1 + len(key), "random")]
    assert {i: found[i] for i, _ in odd_rows if found[i]} == {61: [(0, 300, "hex")]}
    clean = redact(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert texts[102][0] == "id [SECRET] and AKIASHORT"
    assert texts[104] == (f"{text} [SECRET] {text}", 2 * len(text) + 10)
    assert texts[0][0] is None


def test_random_keys_are_found_in_texts_that_hold_little_else(make_documents):
    # All credentials here are made up for the test.
    draw = random.Random(6)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(30)]
    line = f"The new key of the bike dock is {keys[0]}"
    known = "".join(f"api_key={key}\n" for key in keys[1:])
    texts = ["\n".join(keys), keys[0], line, known + keys[0], "The dock at the river opens again on 12 May, see news/2020/docks/river-dock-opens"]
    docs = make_documents(list(enumerate(texts)))
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.secrets if s.kind == "random"] for r in find_secrets(docs).collect()}
    assert found == {0: keys, 1: keys[:1], 2: keys[:1], 3: keys[:1], 4: []}
    assert {r.doc_id: r.text for r in redact(docs).collect()}[0] == "\n".join(["[SECRET]"] * 30)


def test_quality_holds_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropDuplicates(["doc_id"])
    rows = document_quality(spark, tables).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad]) >= 0.85


def test_quality_of_odd_texts_and_without_labels(spark, make_documents, odd_rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(make_documents(odd_rows), none).collect()} == {1.0}
    some = spark.createDataFrame([(i, i % 2, "x") for i in range(40)] + [(None, 1, "x"), (5, None, "x")], "doc_id long, quality int, text string")
    scores = [r.score for r in quality_scores(make_documents(odd_rows), some).collect()]
    assert len(scores) == len(odd_rows)
    assert all(0 <= s <= 1 for s in scores)
    assert quality_scores(make_documents([]), some).count() == 0


def test_shards_follow_weights_and_move_only_into_the_new_one(spark):
    tree = even_tree(16)
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("name", F.lit("x"))
    placed = add_slots(assign_shard(assign_shard(rows, "doc_id", tree, "shard"), "doc_id", with_new_region(tree), "grown"), "doc_id").collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.15 * 20_000 / 16
    assert all(r.grown in (r.shard, 16) for r in placed)
    assert 0.8 < sum(r.grown == 16 for r in placed) * 17 / 20_000 < 1.2
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))


def test_slots_of_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (3,), (3,), (4,)], "doc_id long")
    placed = add_slots(assign_shard(rows, "doc_id", even_tree(2), "shard"), "doc_id").collect()
    assert len({(r.shard, r.slot) for r in placed}) == 5


def test_packed_pieces_give_back_every_document(make_documents, odd_rows):
    rows = [r for r in odd_rows if r[0] is not None] + [(200, "CAFÉ's “été” <|endoftext|> a1b2 don't stop 自転車 é x\x1cy")]
    pieces = pack(make_documents(rows), word_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    assert all(re.fullmatch("10*", f"{r.length:b}") and r.length <= 2048 and len(r.ids) == 4 * r.length for r in pieces)
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    for doc_id, text in dict(rows).items():
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start)
        copies = sum(i == doc_id for i, _ in rows)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own[::copies]), "<u4").tolist() == want
        assert {r.doc_tokens for r in own} == {len(want)}


def test_many_keys_in_one_text_are_scanned_in_time():
    # Made-up keys, one for each line of a long log.
    text = "\n".join(f"line {k} token={hashlib.sha256(str(k).encode()).hexdigest()}" for k in range(40_000))
    began = time.process_time()
    spans = known_forms(text)
    assert random_tokens(text, spans) == []
    assert len(spans) == 80_000 and time.process_time() - began < 20

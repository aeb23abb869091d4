import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripkit.llm import simple8b
from tripkit.llm.token_files import read_tokens, unit_encoder, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "\t", " ", "　", "a", "Bé", "自転", "“q”", "'s", "12", ".", "<", "<|endoftext|>", "\x00", "I'll"]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("most", [1, 300, 50_257, 1 << 32])
def test_codes_are_read_back(n, most):
    ids = np.random.default_rng(n).integers(0, most, n, dtype=np.uint64)
    coded = simple8b.encode(ids)
    assert simple8b.decode(coded).tolist() == ids.tolist()
    blocks = [simple8b.decode_block(coded, k) for k in range(len(coded.word_offsets))]
    assert [i for block in blocks for i in block.tolist()] == ids.tolist()


def test_rare_wide_ids_escape():
    ids = np.full(4096, 5)
    ids[::500] = 50_000
    coded = simple8b.encode(ids)
    assert len(coded.escapes) == 9
    assert coded.words.nbytes + coded.escapes.nbytes < 4096 * 0.7


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=5))
def test_encoder_equals_the_tokenizer(texts):
    ids, bounds = unit_encoder(PATH).encode(pa.array(texts, pa.string()))
    want = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    assert [ids[i:j].tolist() for i, j in zip(bounds, bounds[1:], strict=False)] == [x.ids for x in want]


def test_files_hold_all_documents_in_order(make_documents, odd_rows, spark, scratch_dir):
    write_tokens(make_documents(odd_rows).repartition(3), f"{scratch_dir}/tokens", PATH, files=4, chunk=500)
    found = read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(PATH)

    def ids_of(text):
        return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()

    want = sorted((-1 if i is None else i, zlib.crc32(ids_of(text))) for i, text in odd_rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, zlib.crc32(r.ids)) for r in found) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == [i for i, _ in want]
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens


def test_no_documents(make_documents, odd_rows, spark, scratch_dir):
    write_tokens(make_documents(odd_rows).where("doc_id < 0"), f"{scratch_dir}/tokens", PATH)
    assert read_tokens(spark, f"{scratch_dir}/tokens").count() == 0

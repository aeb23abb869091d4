import os
import random

import pytest
from tokenizers import Tokenizer

from tripkit.llm.token_counts import count_long, count_tokens, piece_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BITS = ["a", "Be", "don't", "'s", " ", "  ", "\n", "\t", "\x1c", " ", "　", "é", "ß", "自転", "9", "12", "!", "<|endoftext|>", "́", "ŉ", "𝒳", ".", "_"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_counts_equal_those_of_whole_texts(spark, make_documents, odd_rows, tokenizer):
    got = sorted(map(tuple, count_tokens(make_documents(odd_rows), PATH, chunk=2000, overlap=16).collect()), key=repr)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows]
    assert got == sorted(want, key=repr)


def test_spliced_chunks_count_like_the_whole_text(tokenizer):
    draw = random.Random(3)
    for _ in range(400):
        text = "".join(draw.choice(BITS) for _ in range(draw.randrange(1, 120)))
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert count_long(piece_counter(PATH), text, chunk=draw.choice([20, 50]), overlap=draw.choice([2, 5, 10])) == want, text


def test_no_rows(make_documents):
    assert count_tokens(make_documents([]), PATH).count() == 0

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tripkit.llm.alignment import align_tokenizers

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [" ", "  ", "\n", " ", "a", "Bé", "自転", "'s", "12", ".", "<|endoftext|>", "<s>", "\x00", "▁", "bike", "ｆ"]


def ends(lengths):
    total, found = 0, []
    for length in lengths:
        total += length
        found.append(total)
    return found


@pytest.fixture(scope="module")
def tokens_of():
    """Per text the ids of both tokenizers and the byte offsets where they end, or None."""
    tokenizer, model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True

    def both(text):
        if not text:
            return None
        encoded = tokenizer.encode(" " + text, add_special_tokens=False)
        lengths = [len(token) for token in encoded.tokens]  # a character for each byte
        b = model.encode(text)
        words = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b), strict=True)]
        if b"".join(words) != (" " + text).encode():
            return None
        return list(zip(encoded.ids, ends(lengths), strict=True)), list(zip(b, ends(map(len, words)), strict=True))

    assert isinstance(tokenizer.decoder, decoders.ByteLevel)
    return both


def brute_force(rows, tokens_of):
    linked, counts = [], Counter()
    for doc_id, text in rows:
        found = tokens_of(text)
        groups = []
        if found:
            a, b = found
            common = sorted({end for _, end in a} & {end for _, end in b})
            for begin, end in zip([0, *common], common, strict=False):
                groups.append([[i for i, at in side if begin < at <= end] for side in (a, b)])
        links = [(i, j) for a, b in groups for i in a for j in b]
        counts.update(set(links))
        linked.append((doc_id, groups, links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for doc_id, groups, links in linked:
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(counts[link] == highest[link[0]] for link in links)
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        yield (doc_id, *sizes, len(groups), len(links), best, sum(counts[link] for link in links), sha256(spelled.encode()).hexdigest() if groups else "")


def test_measures_equal_brute_force(make_documents, odd_rows, tokens_of):
    draw = random.Random(3)
    made_up = [(1000 + k, "".join(draw.choices(PARTS, k=draw.randrange(12)))) for k in range(300)]
    rows = [(i, text[:3000] if text else text) for i, text in odd_rows] + made_up + [(2000 + k, "the same text, again") for k in range(200)]
    found = align_tokenizers(make_documents(rows), BYTE_LEVEL, PIECES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == Counter(brute_force(rows, tokens_of))


def test_no_documents_and_no_texts(make_documents):
    assert align_tokenizers(make_documents([(1, "x")]).where("doc_id < 0"), BYTE_LEVEL, PIECES).count() == 0
    assert [tuple(r) for r in align_tokenizers(make_documents([(1, None), (2, "")]), BYTE_LEVEL, PIECES).orderBy("doc_id").collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]

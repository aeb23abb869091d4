"""Find secrets in texts: known forms by pattern, others by how random they look.

A token that no pattern covers is tested as a string over the encoding that its
characters suggest. Chi-squared uniformity, runs and serial correlation must all
be compatible with random draws, and the token must be unlikely as ordinary text.
What is ordinary starts from English prose and is learnt from the rest of the
document, so keys stand out in texts that hold little else, too. That last
evidence grows with length; a false-discovery rule over the document's tokens
sets how much of it is needed.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import documents, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Alphabets of common encodings, smallest first.
ENCODINGS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
)
#: Letters in about 500 characters of English prose, one in twenty of them a capital, and some digits.
LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (62, 44, 39, 36, 34, 33, 31, 30, 29, 21, 19, 14, 14, 12, 12, 11, 10, 10, 9, 7, 5, 4, 1, 1, 1, 1), strict=True))
ORDINARY = dict.fromkeys(string.digits, 1.0) | {c: 0.95 * n for c, n in LETTERS.items()} | {c.upper(): 0.05 * n for c, n in LETTERS.items()}

Span = tuple[int, int, str]


def known_forms(text: str) -> list[Span]:
    """Assignments to secret-like names, access key ids and long hexadecimal strings."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, alphabet: str) -> float:
    """Probability that random draws from ``alphabet`` look less random, over three tests."""
    n, size = len(token), len(alphabet)
    codes = [alphabet.index(c) for c in token]
    bins = max(2, min(size, n // 5))
    expected = Counter(code * bins // size for code in range(size))
    seen = Counter(code * bins // size for code in codes)
    chi = sum((seen[b] - n * e / size) ** 2 / (n * e / size) for b, e in expected.items())
    spread = 2 / (9 * (bins - 1))
    uniform = 0.5 * math.erfc(((chi / (bins - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = [2 * code >= size for code in codes]
    above = sum(high)
    below = n - above
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 2 * above * below / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    by_runs = _two_sided((runs - mean) / math.sqrt(variance)) if variance > 0 else 0.0
    middle = sum(codes) / n
    power = sum((c - middle) ** 2 for c in codes)
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:], strict=False)) / power if power else 1.0
    return min(1.0, 3 * min(uniform, by_runs, _two_sided(serial * math.sqrt(n))))


def random_tokens(text: str, taken: list[Span], false_share: float = 0.01, least_random: float = 0.003) -> list[Span]:
    """Tokens outside ``taken`` that pass the tests; about ``false_share`` of them are ordinary text."""
    tokens, secret = [], sorted((a, b) for a, b, _ in taken)
    starts, reach = [a for a, _ in secret], list(accumulate((b for _, b in secret), max, initial=0))
    for match in TOKEN.finditer(text):
        token = match[0]
        if reach[bisect_left(starts, match.end())] <= match.start():  # no span that starts before its end goes on into it
            alphabet = next((a for a in ENCODINGS if not set(token) - set(a)), None)
            if alphabet and randomness(token, alphabet) >= least_random:
                secret.append(match.span())
                if any(c.isdigit() for c in token) and any(c.isalpha() for c in token):
                    tokens.append((match, alphabet))
    if not tokens:
        return []
    # What is neither known as a secret nor looks random says how the document's ordinary text looks.
    usual, end = Counter(ORDINARY), 0
    for start, stop in sorted(secret):
        usual.update(text[end:start])
        end = max(end, stop)
    usual.update(text[end:])
    evidence = []
    for match, alphabet in tokens:
        total = sum(usual[c] + 1 for c in alphabet)
        ratio = sum(math.log(total / (usual[c] + 1) / len(alphabet)) for c in match[0])
        evidence.append((math.exp(-max(0.0, ratio)), match))
    evidence.sort(key=lambda x: x[0])
    passed = max((k for k, (p, _) in enumerate(evidence, 1) if p <= false_share * k / len(evidence)), default=0)
    return [(*match.span(), "random") for _, match in evidence[:passed]]


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``secrets``, an array of (start, end, kind).

    Places count code points, the end is exclusive, and spans come in the order
    of start and kind. A NULL or empty text has none. Repeated rows and NULL ids
    give a row each; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                spans = known_forms(text or "")
                spans += random_tokens(text or "", spans)
                found.append([{"start": a, "end": b, "kind": kind} for a, b, kind in in_order(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, secrets array<struct<start: long, end: long, kind: string>>")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars``, if there, counted anew.

    Rows without secrets stay as they are; NULL texts stay NULL.
    """
    schema = docs.schema
    at = schema.fieldNames().index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, lengths = batch.column("text").to_pylist(), {}
            for row, text in enumerate(texts):
                spans = known_forms(text or "")
                spans += random_tokens(text or "", spans)
                if spans:
                    kept, end = [], 0
                    for a, b, _ in in_order(spans):
                        if a >= end:
                            kept += [text[end:a], mark]
                        end = max(end, b)
                    texts[row] = "".join([*kept, text[end:]])
                    lengths[row] = len(texts[row])
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            if lengths and "n_chars" in schema.fieldNames():
                k = schema.fieldNames().index("n_chars")
                counted = [lengths.get(row, n) for row, n in enumerate(batch.column(k).to_pylist())]
                batch = batch.set_column(k, batch.schema.field(k), pa.array(counted, batch.schema.field(k).type))
            yield batch

    return docs.mapInArrow(clean, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    found = find_secrets(documents(spark, tables_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))

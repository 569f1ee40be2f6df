"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first ``i`` characters is a polynomial in a fixed base, taken
modulo a prime. With these prefix values in an array, the hash of any span is a
subtraction and a product, two spans are compared in constant time, and the longest
common extension of two positions is found by binary search.

A fingerprint has the hash of the whole text and, for each of 64 ranges of hash
values, the smallest hash of all spans of ``SPAN`` characters that falls in it. The
part of equal ranges estimates how many spans two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatload.llm.tables import read_table, written

SPAN = 24
RANGES = 64

_PRIME = (1 << 31) - 1
_BASES = (911_382_323, 1_402_024_117)
_powers: dict[tuple[int, int], np.ndarray] = {}


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` below 2^62 modulo the Mersenne prime 2^31 - 1."""
    values = (values & _PRIME) + (values >> np.uint64(31))
    return np.where(values >= _PRIME, values - np.uint64(_PRIME), values)


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` at least; kept between calls."""
    known = _powers.get((base, 0), np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate([known, _reduced(known * np.uint64(pow(base, len(known), _PRIME)))])
    _powers[base, 0] = known
    return known


class PrefixHashes:
    """Prefix hashes of one text, in two bases so that chance matches don't matter."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(self.codes)
        self._prefix: dict[int, np.ndarray] = {}

    def prefix(self, base: int) -> np.ndarray:
        if base not in self._prefix:
            sums = np.cumsum(_reduced(self.codes * _powers_of(base, self.length)[: self.length]), dtype=np.uint64)
            self._prefix[base] = np.concatenate([np.zeros(1, np.uint64), sums % np.uint64(_PRIME)])
        return self._prefix[base]

    def spans(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` characters, comparable between texts."""
        base = _BASES[0]
        prefix, inverse = self.prefix(base), pow(base, -1, _PRIME)
        there = prefix[width:] + np.uint64(_PRIME) - prefix[: len(prefix) - width]
        return _reduced(_reduced(there) * _powers_of(inverse, self.length + 1)[: len(there)])

    def _span(self, base: int, start: int, width: int) -> int:
        """The span's hash, still shifted by its start."""
        prefix = self.prefix(base)
        return (int(prefix[start + width]) - int(prefix[start])) % _PRIME

    def equal(self, start: int, other: PrefixHashes, other_start: int, width: int) -> bool:
        """Whether both spans hold the same characters."""
        return all(
            self._span(b, start, width) * pow(b, other_start, _PRIME) % _PRIME
            == other._span(b, other_start, width) * pow(b, start, _PRIME) % _PRIME
            for b in _BASES
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from the two positions on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> np.ndarray:
        """Whole-text hashes and length, then the smallest span hash of every range (0: none)."""
        whole = [self._span(b, 0, self.length) for b in _BASES] + [self.length & 0xFFFFFFFF]
        smallest = np.zeros(RANGES, np.uint32)
        if self.length:
            hashes = (self.spans(min(SPAN, self.length)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes = np.sort(((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32))
            step = (1 << 32) // RANGES
            first = np.searchsorted(hashes, np.arange(RANGES, dtype=np.uint64) * np.uint64(step))
            there = hashes[np.minimum(first, len(hashes) - 1)]
            filled = (first < len(hashes)) & (there // np.uint64(step) == np.arange(RANGES))
            smallest[filled] = there[filled] % np.uint64(step) % np.uint64(0xFFFF) + np.uint64(1)
        return np.concatenate([np.array(whole, np.uint32), smallest])


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint[:3].astype(">u4").tobytes().hex() + fingerprint[3:].astype(">u2").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The part of spans that two texts share, estimated from their fingerprints; 1 for equal texts."""
    if (one[:3] == other[:3]).all():
        return 1.0
    a, b = one[3:], other[3:]
    return float(((a == b) & (a > 0)).sum() / max(1, ((a > 0) | (b > 0)).sum()))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of the ``following`` text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_start long"
)


def _compared(doc_id: int, text: str, own: PrefixHashes, mark: np.ndarray, following: str, next_mark: np.ndarray) -> tuple:
    changed = edited(text, following)
    hashes = PrefixHashes(changed)
    changed_mark = hashes.fingerprint()
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    return (
        doc_id, own.length, digest, as_text(mark), as_text(changed_mark), likeness(mark, changed_mark),
        likeness(mark, next_mark), own.common_extension(0, hashes, 0),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness.

    The edited text is the document with its second half replaced by the start of
    the next document by id (after the last: the first). ``shared_start`` is the
    number of characters that both begin with. Null texts are empty; an empty
    text shares nothing but with other empty texts. Rows with equal ids follow
    each other by text; those without an id come first. An empty table gives no rows.

    Texts move once, into ranges of ids. Each range's task also gives its first and
    last text, and the pairs across ranges are made from these.
    """
    columns = [c.split()[0] for c in RESULT.split(", ")]
    edge = ["first_id", "first_text", "last_id", "last_text"]
    # Python gets ids as text: beside nulls, numbers would become inexact.
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("doc_id").cast("long").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = before = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                own = PrefixHashes(text)
                now = (doc_id and int(doc_id), text, own, own.fingerprint())
                if before:
                    rows.append((*_compared(*before, text, now[3]), *[None] * len(edge)))
                first, before = first or now[:2], now
            yield pd.DataFrame(rows, columns=columns + edge, dtype=object)
        if before:
            yield pd.DataFrame([(*[None] * len(columns), *first, *before[:2])], columns=columns + edge, dtype=object)

    found = written(ordered.mapInPandas(run, RESULT + ", first_id long, first_text string, last_id long, last_text string"), "fingerprints")
    # One row for each range of ids.
    edges = found.where("first_text is not null").select(*edge)
    order = Window.orderBy("first_id", "first_text", "last_id", "last_text")
    following = F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(order))

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, after in zip(batch["id"], batch["last_text"], batch["following"]):
                own = PrefixHashes(text)
                rows.append(_compared(doc_id and int(doc_id), text, own, own.fingerprint(), after, PrefixHashes(after).fingerprint()))
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    pairs = edges.withColumn("following", following).select(F.col("last_id").cast("string").alias("id"), "last_text", "following")
    return found.where("first_text is null").select(*columns).unionByName(pairs.mapInPandas(across, RESULT))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents beside those of a half-changed copy and of the next document."""
    return fingerprint_documents(read_table(spark, base_dir, "documents", "doc_id", "text"))

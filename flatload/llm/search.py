"""Ranked lexical search through bit-sliced Bloom signatures.

Documents of like size share a block. The block is a table of bits: a slice for each
bit of the signature and a column for each document, so that one ``and`` over a few
slices tells which documents may hold a term. A signature can claim a term that is not
there but never misses one. Terms are also entered once for each power of two that their
count reaches, which bounds the count from above. Weighted sums of slices are therefore
upper bounds of the scores. Only documents whose bound reaches the score of the last
place are read again and scored exactly, however many they are.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatload.llm.tables import read_table, written

#: Items that are searched for at a time; their terms are sent to every worker.
ITEMS_AT_ONCE = 500

#: A term has an entry for each of these counts that it reaches in a document.
COUNTS = (1, 2, 4, 8, 16, 32)

#: Bits of a signature for each entry, at least, and bits that an entry sets.
BITS_PER_ENTRY, BITS_SET = 12, 4

#: A block ends at this many documents, or bits.
BLOCK_DOCUMENTS, BLOCK_BITS = 1024, 1 << 25

#: Stands for a null ``doc_id`` while ids are kept in arrays.
NO_ID = -(1 << 63)

#: Letters in lower case, digits and all bytes of other characters; anything else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of digits, letters and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _slots(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits that entries set in a signature of ``width`` bits, one row for each of ``BITS_SET``."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
    step = (mixed >> np.uint64(33)) | np.uint64(1)
    turns = np.arange(BITS_SET, dtype=np.uint64)[:, None]
    return ((mixed ^ (mixed >> np.uint64(29))) + turns * step) & np.uint64(width - 1)


def signature(text: str | None) -> tuple[int, int, np.ndarray]:
    """A text's number of terms, the width of its signature and the bits set in it."""
    counts = Counter(terms(text))
    hashes, numbers = _hashes(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
    reached = [hashes[numbers >= least] for least in COUNTS]
    entries = sum(map(len, reached))
    width = 1 << max(8, (entries * BITS_PER_ENTRY - 1).bit_length())
    return int(numbers.sum()), width, np.concatenate([_slots(own, level, width).ravel() for level, own in enumerate(reached)])


def _sliced(width: int, block: list[tuple[int, int, np.ndarray]]) -> tuple:
    """One row for a block of documents: their ids and sizes, and the slices one after another."""
    bits = np.zeros((width, len(block)), bool)
    for column, (_, _, slots) in enumerate(block):
        bits[slots, column] = True
    ids, sizes, _ = zip(*block)
    return width, list(ids), list(sizes), np.packbits(bits, axis=1).tobytes()


def sign_documents(documents: DataFrame) -> DataFrame:
    """The signatures of all documents that have a term: ``width``, ``ids``, ``sizes`` and ``slices``.

    ``documents`` has ``doc_id`` and ``text``. A row stands for a block of documents.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks = defaultdict(list)
        row = lambda width: pd.DataFrame([_sliced(width, open_blocks.pop(width))], columns=["width", "ids", "sizes", "slices"])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                size, width, slots = signature(text)
                if not size:
                    continue
                open_blocks[width].append((doc_id, size, slots))
                if len(open_blocks[width]) >= max(1, min(BLOCK_DOCUMENTS, BLOCK_BITS // width)):
                    yield row(width)
        for width in list(open_blocks):
            yield row(width)

    return documents.mapInPandas(run, "width long, ids array<long>, sizes array<long>, slices binary")


class Items:
    """What a block of items asks for, with the weights that the corpus gives its terms.

    ``asked`` has a ``Counter`` of terms for each item, ``held_by`` the number of documents
    that hold a term; ``filled`` documents have terms, ``total`` in all.
    """

    def __init__(self, asked: list[Counter], held_by: dict[bytes, int], filled: int, total: int):
        self.filled, self.total = filled, total
        names = sorted(set().union(*asked))
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * held_by.get(t, 0) + 1))) for t in names}
        self.weights = [{t: repeats * weight[t] for t, repeats in own.items()} for own in asked]
        self.hashes = _hashes(names)
        most = max((sum(own.values()) for own in self.weights), default=0)
        # Whole numbers below 2**24 are exact in single precision.
        self.table = np.zeros((len(asked), len(names)), np.float32 if most < 1 << 24 else np.float64)
        place = {t: i for i, t in enumerate(names)}
        for row, own in zip(self.table, self.weights):
            row[[place[t] for t in own]] = list(own.values())

    def damping(self, size):
        """What a document of ``size`` terms adds to every count, times 1000 / 8."""
        return 25 + 75 * size * self.filled // self.total

    def score(self, text: str | None, wanted: list[int]) -> list[int]:
        """The exact scores of one text for the items ``wanted``."""
        found = terms(text)
        counts, m = Counter(found), self.damping(len(found))
        gain = lambda tf: 1_000_000_000 * tf // (1000 * tf + 8 * m)
        return [sum(w * gain(counts[t]) for t, w in self.weights[i].items() if t in counts) for i in wanted]

    def bounds(self, width: int, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores of a block's documents: one row an item, one column a document."""
        table = np.frombuffer(slices, np.uint8).reshape(width, -1)
        m = self.damping(sizes)
        out, gained = np.zeros((len(self.table), len(sizes))), 0
        alive, present = np.arange(len(self.hashes)), np.uint8(255)
        for level, next_count in enumerate([*COUNTS[1:], None]):
            present = present & np.bitwise_and.reduce(table[_slots(self.hashes[alive], level, width)], axis=0)
            some = present.any(axis=1)
            alive, present = alive[some], present[some]
            if not len(alive):
                break
            most = np.minimum(sizes, next_count - 1) if next_count else sizes
            gain = 1_000_000_000 * most // (1000 * most + 8 * m)
            bits = np.unpackbits(present, axis=1, count=len(sizes)).astype(self.table.dtype)
            out += (self.table[:, alive] @ bits).astype(np.float64) * (gain - gained)
            gained = gain
        return out


def count_terms(documents: DataFrame, names: set[bytes]) -> tuple[dict[bytes, int], int, int]:
    """How many documents hold each of ``names``, how many hold any term at all, and all terms."""
    shared = documents.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_by, filled, total = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                held_by.update(shared.value.intersection(found))
                filled += bool(found)
                total += len(found)
        yield pd.DataFrame({"term": [*held_by, b"", b" "], "n": [*held_by.values(), filled, total]})

    sums = documents.select("text").mapInPandas(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {bytes(r["term"]): r["n"] for r in sums.collect()}
    return counts, counts.pop(b"", 0), counts.pop(b" ", 0)


def _bounded(signatures: DataFrame, items: Items, pick: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``item``, ``doc_id`` and ``bound`` where ``pick`` says so of a block's bounds."""
    shared = signatures.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, ids, sizes, slices in zip(*(batch[c] for c in ("width", "ids", "sizes", "slices"))):
                bounds = shared.value.bounds(width, np.asarray(sizes, np.int64), slices)
                item, column = np.nonzero(pick(bounds))
                yield pd.DataFrame({"item": item, "doc_id": np.asarray(ids, np.int64)[column], "bound": bounds[item, column].astype(np.int64)})

    return signatures.mapInPandas(run, "item long, doc_id long, bound long")


def _first(scored: DataFrame, by: str, places: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def _scored(documents: DataFrame, candidates: DataFrame, items: Items) -> DataFrame:
    """The exact scores above 0 of ``candidates``: ``item``, ``doc_id`` and ``score``.

    Each candidate's text is read once, for all items that want it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(items)
    wanted = written(candidates.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("item").alias("wanted")), "candidates")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [shared.value.score(text, wanted) for text, wanted in zip(batch["text"], batch["wanted"])]
            scored = pd.DataFrame({"item": batch["wanted"], "doc_id": batch["doc_id"], "score": scores})
            yield scored.explode(["item", "score"]).astype("int64")

    read = documents.join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "wanted")
    return read.mapInPandas(run, "item long, doc_id long, score long").where("score > 0")


def _search_block(documents: DataFrame, signatures: DataFrame, texts: list[list[str]], places: int) -> DataFrame:
    asked = [sum((Counter(terms(t)) for t in own), Counter()) for own in texts]
    items = Items(asked, *count_terms(documents, set().union(*asked)))

    def likeliest(bounds: np.ndarray) -> np.ndarray:
        if bounds.shape[1] <= places:
            return bounds > 0
        last = np.partition(bounds, -places, axis=1)[:, -places, None]
        above = bounds > last
        ties = bounds == last
        return (bounds > 0) & (above | ties & (ties.cumsum(axis=1) <= places - above.sum(axis=1, keepdims=True)))

    # The exact scores of the documents with the highest bounds set the least score that counts.
    start = _first(_bounded(signatures, items, likeliest), "bound", places)
    least = np.ones(len(texts))
    for item, own in _first(_scored(documents, start, items), "score", places).toPandas().groupby("item"):
        if len(own) >= places:
            least[item] = own["score"].min()
    left = _bounded(signatures, items, lambda bounds: bounds >= least[:, None])
    return _first(_scored(documents, left, items), "score", places)


def search(documents: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """The ``places`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. The
    score sums, over the item's terms with repeats, the term's rarity times its damped count.
    Documents without any of the terms are not returned, and equal scores go by ``doc_id``.
    Null texts have no terms. Rows with the same ``item_id`` are one item with the terms of
    all its different texts. A null id is an id like any other; rows that repeat a
    ``doc_id`` are ranked one by one. Empty tables give no rows.
    """
    spark = documents.sparkSession
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    signatures = written(sign_documents(documents), "signatures")
    items = written(items.where("text is not null").groupBy("item_id").agg(F.collect_set("text").alias("texts")), "items")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = items.select("item_id", *(F.lit(0).cast(kind).alias(c) for c, kind in (("rank", "int"), ("doc_id", "long"), ("score", "long")))).limit(0)
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        best = _search_block(documents, signatures, [r["texts"] for r in block], places).join(names, "item")
        found = found.union(written(best.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"), "found"))
    return found


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return search(read_table(spark, base_dir, "documents", "doc_id", "text"), read_table(spark, base_dir, "benchmark", "item_id", "text"))

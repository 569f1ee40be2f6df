"""SimHash near-duplicates through multi-index hashing.

A document's fingerprint has one bit for each bit position that is set in over
half of its shingle hashes. Two fingerprints within ``max_distance`` bits of each
other differ, in at least one of their segments, by no more than an even part of
that distance. So each segment's values are kept in a table, the small Hamming
ball around each segment is looked up there, and the complete distance of every
match is checked. The result misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.components import connected_components
from flatload.llm.tables import frugal, read_table, written

#: Segments of a fingerprint: wide enough that a table entry stays rare in large corpora.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

_SPACES = bytes(range(9, 14))
_TO_SPACE = bytes.maketrans(_SPACES, b" " * len(_SPACES))


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first, last)), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of whole texts.

    Words are split at white space, with A-Z in lower case. Shingles keep their
    repeats; a text with fewer words than a shingle is one shingle.
    """

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def linked_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has a column ``fingerprint`` without repeats.
    """
    radius = max_distance // len(SEGMENTS)

    def key(segment: int, mask: Column) -> Column:
        start, width = SEGMENTS[segment]
        value = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
        return F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value"))

    def ball(segment: int) -> Column:
        masks = F.array(*(F.lit(mask).cast("long") for mask in _ball(SEGMENTS[segment][1], radius)))
        return F.transform(masks, lambda mask: key(segment, mask))

    exact = F.array(*(key(i, F.lit(0).cast("long")) for i in range(len(SEGMENTS))))
    table = distinct.select(F.col("fingerprint").alias("b"), F.explode(exact).alias("key")).select("b", "key.*")
    around = F.concat(*(ball(i) for i in range(len(SEGMENTS))))
    looked_up = distinct.select(F.col("fingerprint").alias("a"), F.explode(around).alias("key")).select("a", "key.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return looked_up.join(table, ["segment", "value"]).where(near).select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links between fingerprints
    at most ``max_distance`` bits apart. Equal fingerprints count as one node, so
    thousands of copies cost no more than one text. Texts without words have
    fingerprint 0 and link like any other. Repeated ids give one row each; an
    empty table gives no rows.
    """
    hashed = written(fingerprints(documents, shingle_words), "fingerprints")
    nodes = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    links = linked_fingerprints(nodes.select("fingerprint"), max_distance)
    ids = lambda side: nodes.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id"))
    edges = links.join(ids("a"), "a").join(ids("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    groups = connected_components(edges)
    named = nodes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "first_id").alias("component_id")
    )
    return hashed.join(named, F.col("fingerprint") == F.col("of")).drop("of")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest id stays.

    Documents with a null id cannot be told apart by it, so all of them stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    wanted = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    nameless = wanted.where("id is null")
    return wanted.join(kept, F.col("id") == F.col("kept_id"), "left_semi").unionByName(nameless).select("document.*")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and its group."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

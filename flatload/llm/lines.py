"""Removing lines that many documents repeat, with two Bloom filters.

Every task notes the lines of its documents in a filter of lines seen once and, where they
are there already, in a filter of lines seen twice. The tasks' filters are merged piece by
piece. Then each line is looked up in the merged filter of lines seen twice. Only lines
found there can be repeated: they alone are shuffled, to count their documents exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.tables import read_table, written

#: White space that a line's ends lose before it is compared.
ENDS = b" \t\n\v\f\r"

#: Bits of a filter for each line, and bits that a line sets.
BITS_PER_LINE, BITS_SET = 8, 2

#: Bits of a filter at most (128 MB, sent to every worker). Where lines are too many for it,
#: more of them are suspected and shuffled; the result is the same.
MOST_BITS = 1 << 30

#: Filters are merged in pieces of this many bits.
PIECE_BITS = 1 << 16

#: A key's documents are matched with its count in this many parts.
PARTS = 32


def split_lines(text: str | None) -> list[bytes]:
    """The lines of a text; one empty line for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_key(line: bytes) -> bytes:
    """What of a line is compared: without white space at its ends, A-Z in lower case."""
    return line.strip(ENDS).lower()


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each hash, one row for each of ``BITS_SET``."""
    shifts = np.arange(BITS_SET, dtype=np.uint64)[:, None] * np.uint64(32)
    return (hashes >> shifts & np.uint64(0xFFFFFFFF)) % np.uint64(bits)


def _keys(text: str | None, shortest: int) -> set[bytes]:
    """The different keys of a text that have at least ``shortest`` characters."""
    found = set(map(line_key, split_lines(text)))
    return {k for k in found if len(k.decode("utf-8", "surrogatepass")) >= shortest}


def seen_twice(documents: DataFrame, shortest: int = 1) -> np.ndarray:
    """The filter of lines that at least two documents have, as packed bits.

    It may hold other lines but misses none. Its size follows the number of lines, up to
    ``MOST_BITS``.
    """
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = documents.agg(F.coalesce(F.sum(F.coalesce(breaks, F.lit(0)) + 1), F.lit(0))).first()[0]
    bits = min(MOST_BITS, max(PIECE_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))

    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = [np.zeros(0, np.uint64)]
        for batch in batches:
            hashes += [_hashes(list(_keys(text, shortest))) for text in batch["text"]]
        own, copies = np.unique(np.concatenate(hashes), return_counts=True)
        places, again = np.unique(_bits(own, bits)), np.unique(_bits(own[copies > 1], bits))
        cuts = np.arange(PIECE_BITS, bits, PIECE_BITS, dtype=np.uint64)
        pieces = [np.split(p.astype("<u2"), np.searchsorted(p, cuts)) for p in (places, again)]
        rows = [(i, a.tobytes(), b.tobytes()) for i, (a, b) in enumerate(zip(*pieces)) if len(a)]
        yield pd.DataFrame(rows, columns=["piece", "once", "twice"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(PIECE_BITS, bool), np.zeros(PIECE_BITS, bool)
        for own, again in zip(rows["once"], rows["twice"]):
            places = np.frombuffer(own, "<u2")
            twice[places[once[places]]] = True
            twice[np.frombuffer(again, "<u2")] = True
            once[places] = True
        return pd.DataFrame({"piece": rows["piece"][:1], "twice": [np.packbits(twice).tobytes()]})

    noted = documents.select("text").mapInPandas(note, "piece long, once binary, twice binary")
    merged = np.zeros((bits // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for row in noted.groupBy("piece").applyInPandas(merge, "piece long, twice binary").collect():
        merged[row["piece"]] = np.frombuffer(row["twice"], np.uint8)
    return merged.ravel()


def suspected_lines(documents: DataFrame, twice: np.ndarray, shortest: int = 1) -> DataFrame:
    """``doc_id``, ``key`` and ``hash`` of every line in the filter, once a document."""
    shared = documents.sparkSession.sparkContext.broadcast(twice)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = len(shared.value) * 8
        for batch in batches:
            own = [list(_keys(text, shortest)) for text in batch["text"]]
            keys = [k for found in own for k in found]
            hashes = _hashes(keys)
            places = _bits(hashes, bits)
            twice = shared.value[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1
            picked = np.flatnonzero(twice.all(axis=0))
            names = np.repeat(batch["doc_id"].to_numpy(object), [len(found) for found in own])
            yield pd.DataFrame({"doc_id": names[picked], "key": [keys[i] for i in picked], "hash": hashes[picked].view(np.int64)})

    return documents.mapInPandas(run, "doc_id string, key binary, hash long")


def drop_repeated_lines(documents: DataFrame, least_documents: int = 10, shortest: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text without repeated lines.

    A line goes, wherever it is, if at least ``least_documents`` documents have it. Lines are
    compared without white space at their ends and with A-Z in lower case; those of fewer than
    ``shortest`` characters always stay. With ``keep_first`` the document with the smallest id
    keeps its first copy. A null text is one empty line. Rows with the same id count as
    documents of their own; a null id is an id like any other. An empty table gives no rows.
    """
    # Ids travel as text, in which a null is empty.
    read = documents.select(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).alias("doc_id"), "text")
    suspected = written(suspected_lines(read, seen_twice(read, shortest), shortest), "suspected-lines")
    first = F.min(F.struct(F.col("doc_id").try_cast("long").alias("id"), "doc_id"))["doc_id"]
    repeated = suspected.groupBy("key").agg(F.count("*").alias("documents"), first.alias("first")).where(F.col("documents") >= least_documents)
    # A key of very many documents is matched in parts, so that no task gets all of them.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    repeated = repeated.select("key", "first", parts.alias("part"))
    matched = suspected.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).join(repeated, ["key", "part"])
    dropped = matched.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_set("hash").alias("dropped"), F.collect_set(F.when(F.col("first") == F.col("doc_id"), F.col("hash"))).alias("kept_once"))
    dropped = written(dropped, "dropped-lines")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, gone, once in zip(batch["text"], batch["dropped"], batch["kept_once"]):
                lines, kept = split_lines(text), []
                gone, stay = set(() if gone is None else gone), set(once if keep_first and once is not None else ())
                for line in lines:
                    key = int(_hashes([line_key(line)]).view(np.int64)[0]) if gone else None
                    if key not in gone or key in stay:
                        kept.append(line)
                        stay.discard(key)
                rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"]).assign(doc_id=batch["doc_id"])

    # The lists repeat the same few hashes, so their files are far smaller than their rows in
    # memory. The hint keeps Spark from broadcasting them on the files' word.
    together = read.join(dropped.hint("merge"), F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "dropped", "kept_once")
    result = together.mapInPandas(run, "doc_id string, n_lines long, n_dropped long, kept string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit("")).cast("long"))


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents have."""
    kept = drop_repeated_lines(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

"""Remove long repeated passages by suffix arrays.

A byte is repeated if a string of ``length`` bytes that covers it also starts
somewhere else, in the same text or in another. Equal strings are brought together
without comparing texts pairwise:

1. Every window of ``length`` bytes is named by the 128-byte string (64 bytes in short
   windows) in it with the smallest hash, the leftmost of equals. Neighbouring windows that are named by the
   same place form a run. Equal windows have equal names and lie in different runs.
2. Runs whose name occurs once cannot repeat. Where all runs of a name hold the same
   text, they repeat as a whole.
3. Only names with different texts are left. Their texts, one for each kind, are
   sorted into suffix arrays of bounded size. There, the longest string that a window
   shares with an earlier one is shared with the nearest smaller position before or
   after it in suffix order. If neither agrees in ``length`` bytes, the window is the first.

Names that very many different texts share, such as those of a licence line in ever
new surroundings, would make one suffix array too large. Their windows are matched by
128-bit digests instead, one row for each window, which Spark deals out evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.tables import frugal, read_table, written

#: Bytes of the strings whose hashes name a window, and of those that name one of under ``SHORT`` bytes.
NAMED_BY, NAMED_BY_SHORT, SHORT = 128, 64, 256

#: Texts of one name that go into a suffix array; names with more go by digests.
TEXTS_PER_NAME = 2_000

#: Bytes of text in a suffix array, on average.
ARRAY_BYTES = 750_000

_BYTES_PER_STEP = 2_000_000

#: Low bits that hold a position while hashes are compared; a step has fewer bytes than this.
_PLACE = np.uint64((1 << 24) - 1)

_MIX = np.uint64(0x9E3779B97F4A7C15)

RUN = "name long, kind long, doc_id long, text_key long, start long, windows long"


def _string_hashes(data: bytes, named_by: int) -> np.ndarray:
    """A hash of the ``named_by`` bytes (8, 16, 32 and so on) from every position on."""
    hashes = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)) * _MIX
    width = 8
    while width < named_by:
        hashes = (hashes[:-width] ^ (hashes[width:] >> np.uint64(23))) * _MIX + hashes[width:]
        width *= 2
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from two running minima."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Name, kind, text number, start and number of windows of every run."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    named_by = NAMED_BY_SHORT if length < SHORT else NAMED_BY
    hashes = _string_hashes(data, named_by)
    lowest = _window_minima((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), length - named_by + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(owner[: len(lowest)] == owner[length - 1 :])
    new = np.ones(len(at), bool)
    new[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
    firsts = np.flatnonzero(new)
    windows = np.diff(np.append(firsts, len(at)))
    starts = at[firsts]
    names = hashes[(lowest[starts] & _PLACE).astype(np.int64)]
    digest = xxhash.xxh3_64_intdigest
    kinds = np.fromiter((digest(data[a:b]) for a, b in zip(starts.tolist(), (starts + windows + length - 1).tolist())), np.uint64, len(starts))
    return names.view(np.int64), kinds.view(np.int64), owner[starts], starts - begins[owner[starts]], windows


def _name_windows(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows, froms = [], [], []
            for row, text in enumerate(batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                # Very long texts go in pieces that overlap by all but one byte of a window.
                for begin in range(0, len(data) - length + 1, _BYTES_PER_STEP):
                    texts.append(data[begin : begin + _BYTES_PER_STEP + length - 1])
                    rows.append(row)
                    froms.append(begin)
            steps = np.cumsum([len(t) for t in texts]) // _BYTES_PER_STEP
            for step in np.unique(steps):
                part = np.flatnonzero(steps == step)
                name, kind, owner, start, windows = _runs([texts[i] for i in part], length)
                ids = batch.iloc[np.array(rows)[part][owner]]
                yield pd.DataFrame({
                    "name": name, "kind": kind, "doc_id": ids["doc_id"].to_numpy(), "text_key": ids["text_key"].to_numpy(),
                    "start": start + np.array(froms)[part][owner], "windows": windows,
                })

    return run


def suffix_order(data: bytes, length: int) -> np.ndarray:
    """The rank of every position among all, comparing ``length`` bytes; equal strings get equal ranks.

    Ranks by 8 bytes are refined to 16, 32 and so on. Positions that are already
    alone in their rank are not sorted again. Bytes past the end count as 0.
    """
    padded = data + bytes(length + 8)
    words = np.ndarray((len(data) + length,), ">u8", padded, 0, (1,)).astype(np.uint64)
    order = np.argsort(words)
    rank = np.empty(len(words), np.int64)
    new = np.append(True, words[order[1:]] != words[order[:-1]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    width = 8
    while width < length:
        step = min(width, length - width)
        sizes = np.bincount(rank[: len(data)], minlength=len(rank))
        open_at = np.flatnonzero(sizes[rank[: len(data)]] > 1)
        following = rank[open_at + step]
        group = rank[open_at]
        order = np.argsort(group * len(rank) + following)
        group, second = group[order], following[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new = new_group | np.append(True, second[1:] != second[:-1])
        places = np.arange(len(order))
        within = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(new_group, places, 0))
        refined = rank.copy()
        refined[open_at[order]] = group + within
        rank, width = refined, width + step
    return rank[: len(data)]


def smaller_positions(order: np.ndarray, agrees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The previous and the next smaller position of every position in suffix order.

    ``order`` lists the positions by suffix; ``agrees`` tells which entries agree with
    the one before in as many bytes as count. A smaller position that does not agree
    that far is no match and given as -1, as is a missing one.
    """
    count, sides = len(order), []
    last = np.append(order, -1)
    for step, linked in ((-1, agrees), (1, np.append(agrees[1:], False))):
        near = np.append(np.where(linked, np.arange(count) + step, count), count)
        looking = np.flatnonzero(last[near[:-1]] > order)
        while len(looking):
            # All entries up to a larger one's own nearest are larger still.
            near[looking] = near[near[looking]]
            looking = looking[last[near[looking]] > order[looking]]
        side = np.empty(count, np.int64)
        side[order] = last[near[:-1]]
        sides.append(side)
    return sides[0], sides[1]


def _match(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Find the repeated windows among the kinds of text in one suffix array."""

    def run(kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.sort_values(["doc_id", "text_key", "start"], ignore_index=True)
        sizes = kinds["passage"].map(len).to_numpy()
        windows = kinds["windows"].to_numpy()
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(kinds)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        rank = suffix_order(b"".join(kinds["passage"]), length)[begins[owner] + place]
        # Windows are numbered by document and place, so a smaller number is an earlier occurrence.
        order = np.argsort(rank)
        before, after = smaller_positions(order, np.append(False, rank[order[1:]] == rank[order[:-1]]))
        first = (before < 0) & (after < 0)
        repeated = ~first | (kinds["copies"].to_numpy()[owner] > 1)
        for earlier in (before, after):
            repeated[earlier[earlier >= 0]] = True
        found = np.flatnonzero(repeated)
        return _spans(kinds["name"].to_numpy()[owner[found]], kinds["kind"].to_numpy()[owner[found]], place[found], first[found])

    return run


def _spans(name: np.ndarray, kind: np.ndarray, place: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    """Neighbouring windows of equal standing as one row each: from ``place`` on, ``count`` windows."""
    if not len(name):
        return pd.DataFrame({"name": name, "kind": kind, "place": place, "count": place, "is_first": first})
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (kind[1:] != kind[:-1]) | (place[1:] != place[:-1] + 1) | (first[1:] != first[:-1])
    at = np.flatnonzero(new)
    return pd.DataFrame({"name": name[at], "kind": kind[at], "place": place[at], "count": np.diff(np.append(at, len(name))), "is_first": first[at]})


SPAN = "name long, kind long, place long, count long, is_first boolean"


def _digests(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One row for each window of the given kinds of text, with a digest of its bytes."""

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                owner = np.repeat(np.arange(len(part)), part["windows"])
                place = np.concatenate([np.arange(n) for n in part["windows"]])
                digest = [xxhash.xxh3_128_digest(p[i : i + length]) for p, n in zip(part["passage"], part["windows"]) for i in range(n)]
                rows = part[["name", "kind", "doc_id", "text_key", "start", "copies"]].iloc[owner].reset_index(drop=True)
                yield rows.assign(place=place, digest=digest)

    return run


def _passages(documents: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The text of every kind, cut out of the document where it first occurs."""
    wanted = kinds.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("name", "kind", "start", "windows", "copies", "texts")).alias("parts"))
    schema = "name long, kind long, doc_id long, text_key long, start long, windows long, copies long, texts long, passage binary"

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text, parts in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["parts"]):
                data = text.encode("utf-8", "surrogatepass")
                for p in parts:
                    passage = data[p["start"] : p["start"] + p["windows"] + length - 1]
                    rows.append((p["name"], p["kind"], doc_id, key, p["start"], p["windows"], p["copies"], p["texts"], passage))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    # Rows may repeat both id and text; a kind's text is needed once.
    unique = documents.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    return unique.select("doc_id", "text_key", "text", "parts").mapInPandas(run, schema)


def _place(doc_id: str) -> Column:
    """A document's place in the order of first occurrences: its id; without one, before all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def repeated_spans(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans``: byte ranges to remove, as (start, end) pairs.

    ``documents`` has ``doc_id`` (see ``_place``), ``text_key`` (a hash of the text) and ``text``.
    """
    named = documents.select("doc_id", "text_key", "text").mapInPandas(_name_windows(length), RUN)
    runs = written(named, "runs")
    names = runs.groupBy("name").agg(F.count("*").alias("runs"), F.min("kind").alias("least"), F.max("kind").alias("most")).where("runs > 1")
    # Written first: joined to its own source in one plan, a very frequent name could not be split.
    names = written(names, "run-names")
    shared = written(runs.join(names, "name").withColumn("mixed", F.col("least") != F.col("most")).drop("runs", "least", "most"), "shared-runs")

    place = F.struct("doc_id", "text_key", "start")
    kinds = shared.groupBy("name", "kind", "mixed").agg(F.count("*").alias("copies"), F.min(place).alias("at"), F.max("windows").alias("windows"))
    kinds = written(kinds.select("name", "kind", "mixed", "copies", "windows", "at.*"), "kinds")
    counted = kinds.where("mixed").groupBy("name").agg(F.count("*").alias("texts"))
    passages = written(_passages(documents, kinds.where("mixed").join(counted, "name"), length), "passages")

    size = passages.agg(F.coalesce(F.sum(F.length("passage")), F.lit(0))).first()[0]
    arrays = F.pmod(F.xxhash64("name"), F.lit(1 + size // ARRAY_BYTES))
    sorted_ones = passages.where(F.col("texts") <= TEXTS_PER_NAME).groupBy(arrays.alias("array")).applyInPandas(_match(length), SPAN)
    found = sorted_ones

    crowded = passages.where(F.col("texts") > TEXTS_PER_NAME)
    if not crowded.isEmpty():
        rows = crowded.mapInPandas(_digests(length), "name long, kind long, doc_id long, text_key long, start long, copies long, place long, digest binary")
        rows = written(rows, "digests")
        position = F.struct("doc_id", "text_key", (F.col("start") + F.col("place")).alias("start"))
        equal = rows.groupBy("digest").agg(F.sum("copies").alias("all"), F.min(position).alias("first")).where("all > 1")
        single = rows.join(equal, "digest").select("name", "kind", "place", F.lit(1).cast("long").alias("count"), (position == F.col("first")).alias("is_first"))
        found = found.unionByName(single)

    whole = kinds.where("not mixed").select("name", "kind", F.lit(0).cast("long").alias("place"), F.col("windows").alias("count"), F.lit(True).alias("is_first"))
    found = found.unionByName(whole)
    firsts = kinds.select("name", "kind", F.col("doc_id").alias("first_doc"), F.col("text_key").alias("first_key"), F.col("start").alias("first_start"))
    found = written(found.join(firsts, ["name", "kind"]), "matches")
    spans = shared.join(found, ["name", "kind"])
    if keep_first:
        here = (F.col("doc_id") == F.col("first_doc")) & (F.col("text_key") == F.col("first_key")) & (F.col("start") == F.col("first_start"))
        spans = spans.where(~(F.col("is_first") & here))
    begin = F.col("start") + F.col("place")
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(begin.alias("start"), (begin + F.col("count") + length - 1).alias("end"))).alias("spans"))


def _merged(spans: list | None) -> list[tuple[int, int]]:
    """Byte ranges in order; those that touch or overlap are joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_bytes(data: bytes, gone: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in gone for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Cut repeated passages out of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes
    that stay. With ``keep_first`` a passage stays where it occurs first, by document id
    and position; without, all its copies go. ``length`` is at least 128. Null texts are
    empty. Documents without an id come first. Rows that repeat both id and text count
    as copies of each other; with ``keep_first`` all of them keep what the first one keeps.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(keyed.withColumn("doc_id", _place("doc_id")), length, keep_first).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), "spans")

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, gone = text.encode("utf-8", "surrogatepass"), _merged(found)
                kept = kept_bytes(data, gone)
                rows.append((doc_id, len(data), len(data) - len(kept), len(gone), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(spans, (_place("doc_id") == F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    return joined.select("doc_id", "text", "spans").mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once all strings of 400 bytes that occur twice are gone."""
    cut = remove_repeats(read_table(spark, base_dir, "documents", "doc_id", "text"), 400, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _long_ones(data: bytes, spans: list[tuple[int, int]], words: int, length: int) -> list[tuple[int, int]]:
    """The spans of more than ``words`` words or at least ``length`` bytes."""
    return [(a, b) for a, b in spans if b - a >= length or len(data[a:b].split()) > words]


def cut_repeats(documents: DataFrame, words: int = 50, length: int = 400, shortest: int = 200) -> DataFrame:
    """The documents with later copies of long passages cut out of their texts.

    A passage is long if it has more than ``words`` words or, for texts with few spaces,
    at least ``length`` bytes. Repeats of under ``shortest`` bytes are not looked for,
    whatever their words.

    Keeps the input's columns; ``n_chars`` follows the text where it is present. The
    bytes of a character that a cut splits go with the cut. Documents of which
    nothing is left go; those without text to begin with stay.
    """
    whole = documents.select("doc_id", "text", F.struct("*").alias("document"))
    keyed = whole.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = keyed.select(_place("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "text_key")
    spans = repeated_spans(texts, shortest, keep_first=True).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), "spans")

    def without(text: str, found: list) -> str:
        data = text.encode("utf-8", "surrogatepass")
        gone = _long_ones(data, _merged(found), words, length)
        return kept_bytes(data, gone).decode("utf-8", "ignore") if gone else text

    @F.pandas_udf("string")
    def cut(text: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if f is None else without(t, f) for t, f in zip(text, found)], dtype=object)

    joined = keyed.join(spans, (_place("doc_id") == F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    joined = joined.withColumn("left_over", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans")))
    joined = joined.where("spans is null or left_over <> ''")
    changed = {"text": F.col("left_over"), "n_chars": F.length("left_over")}
    types = dict(documents.dtypes)
    return joined.select(*(
        F.when(F.col("spans").isNull(), F.col("document")[c]).otherwise(changed[c].cast(types[c])).alias(c) if c in changed else F.col("document")[c].alias(c)
        for c in documents.columns
    ))

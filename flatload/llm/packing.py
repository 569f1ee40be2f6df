"""Pack tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm searches for good packings. An individual is a whole
packing, a gene is one filled sequence (a bin). Crossover puts the well-filled
bins of one parent into the other, removes bins that now hold a document twice
and puts the documents so displaced back by best fit.

Documents are dealt out to islands of bounded size, and each island evolves its own
packing. Bins that are as good as full then leave with their documents. The other
bins of each island's best packing, its elite, migrate to fewer islands, where they
start the next population together with the elites of other islands. This ends
when one island holds all that is left, or when merging stops helping.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.tables import frugal, read_table, written

PIECES = "doc_id long, piece int, start long, length long, ids binary"

#: Bytes of text that a task turns into ids at a time.
_BYTES_PER_STEP = 4_000_000

#: Words whose ids a task remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 200_000

#: Python and Arrow split here, tokenizers don't take these for white space.
_ODD_SPACE = "[\x1c-\x1f]"

#: Latin letters that no normalization changes but for case, and what may follow a word of them.
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.lower() != c.upper() and c != "µ")
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[{_LETTERS}]+[{re.escape(_MARKS)}]*$"

_tokenizers: dict[int, WordTokenizer] = {}


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and never joins words across it.

    Texts repeat most of their words, so ids are remembered by word. New plain
    words skip the costly parts of encoding, if samples show that this tokenizer
    lowers case, keeps letters and punctuation apart and maps letters one by one.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer
        self.letters = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in _LETTERS} if split else {}
        samples = ["Straße", "niño", "THE", "re", "Übermäßig", "s", _LETTERS]
        *sampled, marks = self._encoded([*samples, *(w + _MARKS for w in samples), _MARKS])
        alone = self._plain([w.lower() for w in samples])
        self.plain = sampled == [*alone, *(ids + marks for ids in alone)]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case plain words."""
        split = self.tokenizer.model.tokenize
        return [array("I", [token.id for token in split(w.translate(self.letters))]).tobytes() for w in words]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.plain and not w.strip(_LETTERS)]
        self.known.update(zip(plain, self._plain(plain)))
        other = [w for w in words if w not in self.known]
        self.known.update(zip(other, self._encoded(other)))

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word; words of plain letters are in lower case."""
        each = words.dictionary_encode()
        different = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in different if w not in self.known])
        return pa.array(map(self.known.__getitem__, different), pa.binary()).take(each.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        if not self.plain:
            return self._looked_up(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        heads = pc.if_else(is_plain, pc.utf8_lower(pc.utf8_rtrim(words, _MARKS)), words)
        tails = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        return pc.binary_join_element_wise(self._looked_up(heads), self._looked_up(tails), b"")

    def joined_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if pc.any(pc.match_substring_regex(texts, _ODD_SPACE)).as_py():
            odd = re.compile(_ODD_SPACE).search
            words = pa.array([[t] if odd(t) else t.split() for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(texts)
        each = words.flatten().dictionary_encode()
        found = self._word_ids(each.dictionary).take(each.indices)
        ends = np.frombuffer(found.buffers()[1], "<i4")[words.offsets.to_numpy()] // 4
        return np.frombuffer(found.buffers()[2] or b"", "<u4")[: ends[-1]], np.diff(ends)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned little-endian 32-bit numbers."""
        ids, lengths = self.joined_ids(pa.array(texts, pa.string()))
        for end, length in zip(np.cumsum(lengths), lengths):
            yield ids[end - length : end].tobytes()


def _tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer; workers live on between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def tokenized_pieces(documents: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's ids, ended by ``end_id``, in pieces of at most ``capacity``.

    ``definition`` is the content of a tokenizer's JSON file; it is sent to the
    workers, which need no such file. Only documents longer than ``capacity`` are
    cut. Null texts are empty and give a piece with the end id alone. ``ids`` holds
    a piece's ids as unsigned little-endian 32-bit numbers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, lengths = _tokenizer(shared.value).joined_ids(texts)
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        lengths = lengths.astype("i8") + 1
        pieces = -(-lengths // capacity)
        document = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(document)) - (np.cumsum(pieces) - pieces)[document]
        start = piece * capacity
        length = np.minimum(capacity, lengths[document] - start)
        places = np.concatenate([[0], 4 * np.cumsum(length)]).astype("<i4")
        data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(places), pa.py_buffer(ids)])
        columns = [doc_ids.take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            step = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8") // _BYTES_PER_STEP
            cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
            for at, end in pairwise(cuts):
                if end > at:
                    yield pieces(batch["doc_id"][at:end], texts[at:end])
        _tokenizer(shared.value).known = {}  # the worker lives on and needs its memory for other work

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class _Bins:
    """A packing under construction, with best fit by free space in constant time."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit f is set if a bin has f free places

    def add(self, items: list[int], free: int) -> None:
        self.by_free[free].append(len(self.bins))
        self.open |= 1 << free
        self.bins.append(items)

    def place(self, items: list[int]) -> None:
        """Put each item where it leaves the least space, the longest items first."""
        for item in sorted(items, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[item]
            fits = self.open >> length
            if not fits:
                self.add([item], self.capacity - length)
                continue
            free = length + (fits & -fits).bit_length() - 1
            at = self.by_free[free].pop()
            if not self.by_free[free]:
                self.open ^= 1 << free
            self.bins[at].append(item)
            self.by_free[free - length].append(at)
            self.open |= 1 << (free - length)


def evolve(lengths: list[int], capacity: int, elite: list[list[int]], seed: int, population: int = 6, generations: int = 12) -> list[list[int]]:
    """The best packing found, as lists of item numbers.

    ``elite`` is a packing to start from (may be empty). Stops early at a packing
    that no other can beat, as its number of bins is the least possible.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    size = lambda items: sum(lengths[i] for i in items)
    # Many bins of the same number are told apart by how unevenly they are filled.
    fitness = lambda bins: (-len(bins), sum(size(b) ** 2 for b in bins))

    def packed(keep: list[list[int]]) -> list[list[int]]:
        inside = {i for b in keep for i in b}
        made = _Bins(lengths, capacity)
        for b in keep:
            made.add(list(b), capacity - size(b))
        made.place([i for i in range(len(lengths)) if i not in inside])
        return made.bins

    people = [packed([])]
    if elite:
        people.append(elite)
    while len(people) < population and len(min(people, key=len)) > least:
        base = people[0]
        people.append(packed([base[i] for i in np.flatnonzero(rng.random(len(base)) < 0.5)]))
    for _ in range(generations):
        people.sort(key=fitness, reverse=True)
        if len(people[0]) <= least:
            break
        first, second = people[0], people[int(rng.integers(1, len(people)))]
        # The fuller a bin of the second parent, the likelier it is handed over.
        injected = [b for b in second if rng.random() < (size(b) / capacity) ** 8 * 0.5]
        taken = {i for b in injected for i in b}
        people[-1] = packed(injected + [b for b in first if taken.isdisjoint(b)])
    return max(people, key=fitness)


def _island(columns: list[str], capacity: int, full: float, epoch: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Evolve one island's packing; bins that migrate are numbered, the others get -1."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        elite = [list(b) for k, b in rows.groupby("bin").indices.items() if k >= 0]
        bins = evolve(rows["length"].tolist(), capacity, elite if len(rows) == sum(map(len, elite)) else [], seed=epoch)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out = rows.iloc[[i for b in bins for i in b]].reset_index(drop=True)
        ends, filled = out["length"].cumsum(), out.groupby(number)["length"].sum()
        out["offset"] = ends - out["length"] - (filled.cumsum() - filled).to_numpy()[number]
        out["sequence_id"] = (epoch << 56) + (int(key[0]) << 20) + number
        out["bin"] = np.where(last | (filled.to_numpy()[number] >= full * capacity), -1, out["sequence_id"])
        return out[[*columns, "sequence_id", "offset", "bin"]]

    return run


def pack(pieces: DataFrame, capacity: int = 2048, island_size: int = 4000, full: float = 0.998) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns stay. Bins filled to the part ``full`` are final; the rest migrates.
    Equal input gives equal packings. An empty table gives no rows.
    """
    columns = pieces.columns
    kind = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema.simpleString()
    schema = kind.removeprefix("struct<").removesuffix(">")

    whole = pieces.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    left = pieces.where(F.col("length") < capacity).withColumn("bin", F.lit(-1).cast("long"))
    count, done, epoch = left.count(), [whole], 0
    while count:
        islands = -(-count // island_size)
        # A bin's documents stay together when they migrate.
        home = F.when(F.col("bin") < 0, F.xxhash64("doc_id", "piece")).otherwise(F.xxhash64("bin"))
        dealt = left.withColumn("island", F.pmod(home, F.lit(islands)))

        packed = written(dealt.groupBy("island").applyInPandas(_island(columns, capacity, full, epoch, islands == 1), schema + ", bin bigint"), "packing")
        left = packed.where("bin >= 0")
        remaining = left.count()
        if remaining > 0.9 * count:  # what is left doesn't fit together any better
            done.append(packed.drop("bin"))
            break
        done.append(packed.where("bin < 0").drop("bin"))
        left = left.drop("sequence_id", "offset")
        count, epoch = remaining, epoch + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them; see ``tokenized_pieces`` and ``pack``.

    The ``ids`` of a sequence's pieces, in order of ``offset``, are the sequence.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Documents may repeat, so pieces are told apart by a number of their own.
    numbered = tokenized_pieces(documents, definition, capacity).withColumn("number", F.monotonically_increasing_id())
    pieces = written(numbered, "pieces")
    # Lengths are enough to pack by; the ids move once, to their places.
    places = pack(pieces.drop("ids"), capacity)
    return places.join(pieces.select("number", "ids"), "number").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids.

    The tokenizer file defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packed_documents(read_table(spark, base_dir, "documents", "doc_id", "text"), file)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

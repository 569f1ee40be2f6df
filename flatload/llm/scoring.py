"""Language-model scores by context-tree weighting.

The model predicts a text's bytes. Each byte is eight binary decisions, and each
decision has a tree of contexts: the bytes before it, up to ``DEPTH`` of them. Every
context keeps a Krichevsky-Trofimov estimate from how the decision fell there in the
training texts. A context's estimate is weighted against those of its longer contexts
by how well each explains the training texts, so every depth has its say.

A text is scored as its words in order: A-Z in lower case, one space between words, a
line break at the end. Negative logarithms to base 2 are the code length in bits.

The tree is never held in one place. Texts are dealt into chunks; each chunk names the
strings of ``DEPTH`` + 1 bytes that it needs, the model is computed over these by
ranges of contexts, and the answers are joined back to the chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.folds import fold
from flatload.llm.tables import frugally, read_table, written

DEPTH = 5

#: Characters of text in one chunk, and strings in one part of the tree, on average.
CHUNK_CHARACTERS, PART_STRINGS = 20_000_000, 500_000

_STEP = 1_000_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_HALF = np.log(0.5)


def plain(text: str | None) -> bytes:
    """The text in the form that is scored."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).strip(b" ")
    return (b" ".join(data.split()) if b"  " in data else data) + b"\n"


def _steps(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows with their plain texts, a few at a time: arrays over all bytes take far more memory than these.

    However short the texts, fewer than 65,536 come at a time.
    """
    for _, some in rows.groupby(rows["text"].map(lambda t: len(t or "") + 17).cumsum() // _STEP):
        yield some, [plain(t) for t in some["text"]]


def strings(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts, its context and itself as one number.

    The nearest context byte is the most significant, the predicted byte the least.
    Texts start in the context of line breaks.
    """
    data = b"\n" * (DEPTH + 1) + b"".join(texts) + b"\n"
    sizes = np.array([len(t) for t in texts])
    # Eight bytes each: one too many, the context, the byte itself and the one after it.
    around = np.ndarray((sizes.sum(),), "<i8", data, 0, (1,))
    found = (around & ((1 << 8 * (DEPTH + 1)) - 256)) | ((around >> 8 * (DEPTH + 1)) & 255)
    begins = np.cumsum(sizes) - sizes
    for place in range(DEPTH):
        at = begins[sizes > place] + place
        before = (1 << 8 * (DEPTH + 1 - place)) - 256
        found[at] = (found[at] & ~before) | (int.from_bytes(b"\n" * 8) & before)
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of the given ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and end in order, and how many of them each text has."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    space, end = data == 32, data == 10
    starts = np.flatnonzero(end | (~space & np.append(True, (space | end)[:-1])))
    following = np.append(starts[1:], len(data))
    sizes = following - space[following - 1] - starts
    # Words are hashed in pieces of eight bytes, each together with its place in the word.
    pieces = (sizes + 7) // 8
    begins = np.cumsum(pieces) - pieces
    place = 8 * (np.arange(pieces.sum()) - np.repeat(begins, pieces))
    piece = np.ndarray((len(data),), "<u8", joined + bytes(8), 0, (1,))[np.repeat(starts, pieces) + place]
    unused = 8 * np.maximum(8 - (np.repeat(sizes, pieces) - place), 0).astype(np.uint64)
    piece = (piece << unused) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = _mixed(np.add.reduceat(_mixed(piece), begins) + sizes.astype(np.uint64))
    return keys.view(np.int64), np.diff(np.flatnonzero(end[starts]), prepend=-1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series."""
    small = x < 8
    y = np.where(small, x + 8, x)
    out = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    shift = np.where(small, x, 1.0)
    return out - np.where(small, np.log(np.prod([shift + i for i in range(8)], axis=0)), 0.0)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


class Level:
    """All contexts of one depth for one binary decision of the byte."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        """``longer``: the summed log probability of each row's longer contexts; none at the deepest level."""
        self.keys, self.back = np.unique(keys, return_inverse=True)
        total = lambda values: np.bincount(self.back, values, len(self.keys))
        self.zeros, self.ones = total(zeros), total(ones)
        own = estimate(self.zeros, self.ones)
        self.weighted = own if longer is None else _HALF + np.logaddexp(own, total(longer))
        self.stop = np.ones(len(own)) if longer is None else np.exp(_HALF + own - self.weighted)


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int, shortest: int) -> list[Level]:
    """The levels of one decision from ``DEPTH`` down to ``shortest``."""
    symbol = keys & 255
    node, one = (1 << bit) | (symbol >> (8 - bit)), (symbol >> (7 - bit)) & 1
    levels = [Level((keys & ~255) | node, counts * (1 - one), counts * one, None)]
    for _ in range(DEPTH - shortest):
        last = levels[-1]
        levels.append(Level((last.keys >> 16 << 8) | (last.keys & 255), last.zeros, last.ones, last.weighted))
    return levels


def _summary(part: pd.DataFrame) -> pd.DataFrame:
    """Counts and weighted probabilities of the part's two-byte contexts."""
    keys, counts = part["key"].to_numpy(), part["n"].to_numpy(float)
    ends = [_levels(keys, counts, bit, 2)[-1] for bit in range(8)]
    join = lambda name: np.concatenate([getattr(e, name) for e in ends])
    return pd.DataFrame({"context": join("keys"), "zeros": join("zeros"), "ones": join("ones"), "weighted": join("weighted")})


def _predict(top: list[Level]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Log probability of each string's last byte, given ``top``, the levels of one and no context bytes."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = part["key"].to_numpy(), part["n"].to_numpy(float)
        total = np.zeros(len(keys))
        for bit in range(8):
            one = (keys >> (7 - bit)) & 1
            at, chance, seen = np.arange(len(keys)), None, None
            for level in [*_levels(keys, counts, bit, 2), *top]:
                if level in top:
                    shift = 8 * (DEPTH + 1 - (1 if level is top[0] else 0))
                    at = np.searchsorted(level.keys, (keys >> shift << 8) | (1 << bit) | ((keys & 255) >> (8 - bit)))
                else:
                    at = level.back[at]
                zeros, ones = level.zeros[at], level.ones[at]
                own = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
                # A longer context that training never met says nothing.
                chance = own if chance is None else np.where(seen, level.stop[at] * own + (1 - level.stop[at]) * chance, own)
                seen = zeros + ones > 0
            total += np.log10(chance)
        return pd.DataFrame({"is_word": False, "key": keys, "value": total})

    return run


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several pairs of keys and counts as one."""
    keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in parts]), len(keys))


def _needs(chunk: pd.DataFrame) -> pd.DataFrame:
    """The strings and words of one chunk, each with its count in the training texts."""
    out = []
    for is_word, keys_of in ((False, strings), (True, lambda texts: tokens(texts)[0])):
        parts = []
        for learned, rows in chunk.groupby("learned"):
            for _, texts in _steps(rows):
                keys, counts = np.unique(keys_of(texts), return_counts=True)
                parts.append((keys, counts * learned))
                # Most steps repeat what others have; kept apart, they would take several times the memory.
                parts = [_summed(parts)] if len(parts) == 8 else parts
        keys, counts = _summed(parts)
        out.append(pd.DataFrame({"chunk": chunk["chunk"].iloc[0], "is_word": is_word, "key": keys, "n": counts.astype(np.int64)}))
    return pd.concat(out)


def _scores(chunk: pd.DataFrame, known: pd.DataFrame, train_tokens: int, train_kinds: int) -> pd.DataFrame:
    """The scores of one chunk's texts; ``known`` has the value of every string and the count of every word in them."""
    known = known.sort_values("key")
    is_word, keys, values = (known[c].to_numpy() for c in ("is_word", "key", "value"))
    string_keys, string_values, word_keys, word_counts = keys[~is_word], values[~is_word], keys[is_word], values[is_word]
    out = []
    for rows, texts in _steps(chunk):
        of_word, n_tokens = tokens(texts)
        kinds, back = np.unique(of_word, return_inverse=True)
        counts = word_counts[np.searchsorted(word_keys, kinds)][back]
        firsts = np.cumsum(n_tokens) - n_tokens
        sizes = np.array([len(t) for t in texts])
        # Sorted, equal strings are looked up once; the low bits tell whose they are.
        mine = np.sort((strings(texts).astype(np.uint64) << np.uint64(16)) | np.repeat(np.arange(len(texts), dtype=np.uint64), sizes))
        keys = (mine >> np.uint64(16)).view(np.int64)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found = np.repeat(string_values[np.searchsorted(string_keys, keys[new])], np.diff(new, append=len(keys)))
        score = np.bincount((mine & np.uint64(0xFFFF)).view(np.int64), found, len(texts))
        out.append(pd.DataFrame({
            "doc_id": rows["doc_id"], "learned": rows["learned"], "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, firsts, dtype=np.int64), "train_tokens": train_tokens,
            "base_score": np.add.reduceat(np.log10((counts + 1) / (train_tokens + train_kinds + 1)), firsts),
            "score": score, "bits_per_byte": -score / np.log10(2) / sizes,
        }))
    return pd.concat(out)


def score_documents(documents: DataFrame) -> DataFrame:
    """Score whole texts with a model of the texts marked ``learned``.

    ``documents`` has ``doc_id``, ``text`` and ``learned``. Returns per row: ``doc_id``,
    ``learned``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (log10 probability of the tokens by their
    smoothed frequencies), ``score`` (log10 probability of the text by the context
    tree) and ``bits_per_byte``. Null texts are empty and consist of the end alone.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("learned", F.lit(False)).alias("learned"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "learned"), F.lit(1 + size // CHUNK_CHARACTERS)))
    needs = chunked.groupBy("chunk").applyInPandas(lambda chunk: frugally(_needs, chunk), "chunk long, is_word boolean, key long, n long")
    needs = written(needs, "needed-strings")
    counts = written(needs.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "string-counts")
    train_tokens, train_kinds, number = counts.agg(
        F.coalesce(F.sum(F.when(F.col("is_word"), F.col("n"))), F.lit(0)), F.count_if(F.col("is_word") & (F.col("n") > 0)), F.count_if(~F.col("is_word"))
    ).first()

    # A part holds whole subtrees: all strings whose two nearest context bytes agree.
    near = F.shiftright("key", 8 * (DEPTH - 1))
    parts = counts.where("not is_word").select("key", "n", F.pmod(F.xxhash64(near), F.lit(1 + number // PART_STRINGS)).alias("part"))
    summary = parts.groupBy("part").applyInPandas(lambda part: frugally(_summary, part), "context long, zeros double, ones double, weighted double")
    # One row per context byte and decision: 65,280 at most.
    shorter = F.shiftleft(F.shiftright("context", 16), 8).bitwiseOR(F.col("context").bitwiseAND(F.lit(255)))
    one = summary.groupBy(shorter.alias("key")).agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).orderBy("key").toPandas()
    first = Level(*(one[c].to_numpy() for c in ("key", "zeros", "ones", "weighted")))
    top = [first, Level(first.keys & 255, first.zeros, first.ones, first.weighted)]

    predict = _predict(top)
    answers = parts.groupBy("part").applyInPandas(lambda part: frugally(predict, part), "is_word boolean, key long, value double")
    answers = answers.unionByName(counts.where("is_word").select("is_word", "key", F.col("n").cast("double").alias("value")))
    answered = needs.select("chunk", "is_word", "key").join(answers, ["is_word", "key"])

    def scores(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return frugally(_scores, chunk, known, train_tokens, train_kinds)

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInPandas(scores, schema)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language-model score; one fold in seven is never learned from."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    scored = score_documents(documents.withColumn("learned", fold(F.col("doc_id"), 7) != 2))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the wording
that toxic texts share with each other but hardly with ordinary ones. A window, one
word with its borders, is compressed with both. Where the toxic dictionary covers
the whole window with one reference and the ordinary one needs more bytes, the
window counts as evidence; the more bytes it saves, the stronger. A logistic
function, calibrated on the labelled texts, turns a text's counts into a score.

Texts repeat most of their words, so every worker remembers the lengths of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.folds import fold, sample_by_class
from flatload.llm.tables import read_table

#: Labelled documents of each class that the dictionaries and thresholds are fitted on, at most.
TRAINING_DOCUMENTS = 3000

ORDINARY_BYTES, TOXIC_BYTES = 16_384, 4_096

#: A document's wording is toxic from this many toxic texts on, and at this many times the ordinary rate.
SHARED_BY, TIMES_AS_COMMON = 5, 10

#: Bytes saved on a window, from which it counts as evidence of each strength.
SAVINGS = (3, 4, 5, 6, 7, 8)

REMEMBERED_WORDS = 1_000_000

# The frame around a window has a constant cost. Without it the compressor would store short windows as they are.
_BEFORE, _AFTER = b"=" * 40 + b" ", b" " + b"=" * 12

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The text's words: runs of letters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class ToxicityModel:
    """Dictionaries, thresholds and weights; small, and sent to every worker."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.dictionaries = (ordinary, toxic)
        self.weights = np.zeros(len(SAVINGS) + 1)
        self._open()

    def _open(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ordinary, self.toxic = (_compressor(d) for d in self.dictionaries)
        # What one reference into a dictionary costs at most, frame included.
        self.covered = len(self.toxic.compress(_BEFORE + _AFTER)) + 7

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def saved(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on a window it covers; 0 for any other."""
        window = _BEFORE + word + _AFTER
        length = len(self.toxic.compress(window))
        return max(0, len(self.ordinary.compress(window)) - length) if length <= self.covered else 0

    def evidence(self, text: str | None) -> np.ndarray:
        """For each strength, the logarithm of the number of windows that reach it."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        found, known = words(text), self.known
        for word in set(found).difference(known):
            known[word] = self.saved(word)
        saved = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        return np.log1p([(saved >= least).sum() for least in SAVINGS])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.weights[0] + self.evidence(text) @ self.weights[1:]))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=len(dictionary), min_match=3, strategy=zstandard.STRATEGY_BTULTRA,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary for the samples; with too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return (b" ".join(samples) or b" ")[-size:].rjust(8)


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Train both dictionaries, then calibrate the evidence by weighted logistic regression."""
    split = [words(t) for t in texts]
    counts = Counter(), Counter()
    for found, label in zip(split, toxic):
        counts[label].update(set(found))
    rate = max(1, toxic.sum()) / max(1, (1 - toxic).sum())
    telling = {w for w, n in counts[1].items() if n >= SHARED_BY and n > TIMES_AS_COMMON * counts[0][w] * rate}
    shared = [b" " + b" ".join(own) + b" " for found, label in zip(split, toxic) if label and (own := [w for w in found if w in telling])]
    plain = [b" ".join(found) for found, label in zip(split, toxic) if not label]
    model = ToxicityModel(_trained([p[i : i + 512] for p in plain for i in range(0, len(p), 512)], ORDINARY_BYTES), _trained(shared * 3, TOXIC_BYTES))

    x = np.array([[1.0, *model.evidence(t)] for t in texts]).reshape(len(texts), -1)
    for _ in range(30 if len(texts) else 0):  # Newton steps with a light pull to 0
        p = 1 / (1 + np.exp(-x @ model.weights))
        pull = np.full(x.shape[1], 1.0)
        slope = x.T @ (weight * (toxic - p)) - pull * model.weights
        model.weights += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(pull), slope)
    return model


def score_documents(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id`` and the toxicity ``score``, 0 to 1, of every whole text.

    ``examples`` are what the model is fitted on: a bounded sample of ``doc_id``,
    ``text``, ``toxic`` (0 or 1) and ``weight`` (the rows that each stands for). Null
    and empty texts score like texts without any evidence. Without examples every
    score is 0.5.
    """
    rows = examples.select("doc_id", "text", "toxic", "weight").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64), rows["weight"].to_numpy(float))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [shared.value.score(t) for t in batch["text"]]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document; one fold in five is never learned from."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    labels = read_table(spark, base_dir, "labels", "doc_id", "toxic").where(fold(F.col("doc_id"), 5) != 0)
    picked = sample_by_class(labels, "toxic", TRAINING_DOCUMENTS)
    examples = documents.join(F.broadcast(picked), "doc_id")  # a bounded number of rows
    scored = score_documents(documents, examples)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language identification by sparse multinomial logistic regression.

A text's features are its character bigrams and trigrams, hashed to ``FEATURES``
slots and weighted by frequency and inverse document frequency. The weights are
learned by the follow-the-regularised-leader rule with an elastic-net penalty: its
absolute part keeps weights of uninformative features at exactly 0. A temperature,
fitted on examples that the weights were not learned from, makes scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.folds import fold, sample_by_class
from flatload.llm.tables import frugal, read_table

#: Labelled documents of each language that the weights are fitted on, at most.
TRAINING_DOCUMENTS = 1500

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

UNKNOWN = "und"

#: Learning rate, its smoothing, and the absolute and squared penalties.
ALPHA, BETA, ABSOLUTE, SQUARED = 0.5, 1.0, 0.02, 0.001

#: Characters whose features are counted at a time.
CHARACTERS_PER_STEP = 1_000_000


def _slots(codes: np.ndarray, width: int) -> np.ndarray:
    """The hashed slot of every run of ``width`` characters."""
    count = len(codes) - width + 1
    mixed = np.full(count, width, np.uint32)
    for i in range(width):
        mixed = (mixed ^ codes[i : i + count]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - FEATURE_BITS)


def count_features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Feature counts of whole texts, a group of texts at a time.

    Yields the number of texts in the group and, sorted by text, the arrays of text
    number, slot and count. Texts are lower-cased and framed by spaces.
    """
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at < len(texts) and (not group or size < CHARACTERS_PER_STEP):
            group.append(f" {(texts[at] or '').lower()} ")
            size += len(group[-1])
            at += 1
        codes = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), "<u4")
        owner = np.repeat(np.arange(len(group)), [len(g) for g in group])
        keys = []
        for width in (2, 3):
            inside = owner[: len(codes) - width + 1] == owner[width - 1 :]
            keys.append((owner[: len(inside)][inside] << FEATURE_BITS) + _slots(codes, width)[inside])
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield len(group), found >> FEATURE_BITS, found & (FEATURES - 1), counts


def document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each slot occurs.

    Tasks count their own texts; the sums are one row per slot, so what reaches the
    driver does not grow with the table.
    """

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for size, _, slots, _ in count_features(batch["text"].tolist()):
                total += size
                seen += np.bincount(slots, minlength=FEATURES)
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.append(slots, -1), "texts": np.append(seen[slots], total)})

    sums = documents.select("text").mapInPandas(run, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas()
    frequencies = np.zeros(FEATURES)
    known = sums[sums["slot"] >= 0]
    frequencies[known["slot"].to_numpy(np.int64)] = known["texts"]
    return int(sums.loc[sums["slot"] == -1, "texts"].sum()), frequencies


class LanguageModel:
    """Weights of every language; small, and sent to every worker."""

    def __init__(self, languages: list[str], texts: int, frequencies: np.ndarray):
        self.languages = languages
        self.rarity = (np.log((1 + texts) / (1 + frequencies)) + 1).astype(np.float32)
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.temperature = 1.0

    def features(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """As ``count_features``, with each text's values scaled to length 1."""
        for size, owner, slots, counts in count_features(texts):
            values = (1 + np.log(counts)) * self.rarity[slots]
            norms = np.sqrt(np.bincount(owner, values * values, size))
            yield size, owner, slots, values / norms[owner]

    def logits(self, texts: list[str | None]) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)))]
        for size, owner, slots, values in self.features(texts):
            out.append(np.stack([np.bincount(owner, values * w[slots], size) for w in self.weights.T], axis=1))
        return np.concatenate(out)

    def learn(self, texts: list[str | None], classes: np.ndarray, passes: int = 3) -> None:
        """Go through the examples one by one, ``passes`` times."""
        rows = []
        for size, owner, slots, values in self.features(texts):
            cuts = np.searchsorted(owner, np.arange(1, size))
            rows += zip(np.split(slots, cuts), np.split(values, cuts))
        pulled = np.zeros((FEATURES, len(self.languages)))
        squares = np.zeros_like(pulled)

        def weights(slots: np.ndarray | slice) -> np.ndarray:
            z = pulled[slots]
            rate = (BETA + np.sqrt(squares[slots])) / ALPHA + SQUARED
            return np.where(np.abs(z) <= ABSOLUTE, 0.0, (np.sign(z) * ABSOLUTE - z) / rate)

        for _ in range(passes):
            for (slots, values), target in zip(rows, classes):
                w = weights(slots)
                slope = _softmax(values @ w)
                slope[target] -= 1
                gradient = values[:, None] * slope
                step = (np.sqrt(squares[slots] + gradient**2) - np.sqrt(squares[slots])) / ALPHA
                pulled[slots] += gradient - step * w
                squares[slots] += gradient**2
        self.weights = weights(slice(None)).astype(np.float32)

    def calibrate(self, texts: list[str | None], classes: np.ndarray) -> None:
        """Choose the temperature under which the examples' true languages are likeliest."""
        if not len(classes):
            return
        logits = self.logits(texts)
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean()
        self.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chances = _softmax(self.logits(texts) / self.temperature)
        best, lettered = chances.argmax(axis=1), [any(map(str.isalpha, t or "")) for t in texts]
        names = [self.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)]
        return names, np.where(lettered, chances.max(axis=1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with null language or text are ignored.

    Document frequencies cover all rows; weights come from a bounded sample of each
    language, of which one part in five sets the temperature.
    """
    labelled = labelled.where("lang is not null and text is not null")
    texts, frequencies = document_frequencies(labelled)
    rows = sample_by_class(labelled, "lang", TRAINING_DOCUMENTS).select("doc_id", "text", "lang").toPandas()
    rows = rows.sample(frac=1, random_state=0) if len(rows) < 2 else rows.sort_values("doc_id").sample(frac=1, random_state=0)
    model = LanguageModel(sorted(rows["lang"].unique()), texts, frequencies)
    classes = rows["lang"].map(model.languages.index).to_numpy(np.int64)
    apart = np.arange(len(rows)) % 5 == 0
    model.learn(rows["text"][~apart].tolist(), classes[~apart])
    model.calibrate(rows["text"][apart].tolist(), classes[apart])
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A null text or one without any letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @frugal
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def identified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; one fold in five is never learned from."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = fit(documents.where(fold(F.col("doc_id"), 5) != 0))
    return identify(documents, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose language can be told; those without any letters go.

    A null ``lang`` becomes the predicted language; one that is given stays. The model is
    learned from ``labelled``; see ``fit``. If no language can be learned there, every
    document with a letter stays as it is.
    """
    model = fit(labelled)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    @frugal
    def language(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.predict(batch.tolist())[0], dtype=object)

    # Said to be nondeterministic, so that Spark predicts once for both uses.
    found = documents.select(F.struct("*").alias("document"), language.asNondeterministic()("text").alias("predicted"))
    kept = found.where(F.col("predicted") != UNKNOWN)
    filled = {"lang": F.coalesce(F.col("document")["lang"], "predicted")} if "lang" in documents.columns else {}
    return kept.select(*(filled.get(c, F.col("document")[c]).alias(c) for c in documents.columns))

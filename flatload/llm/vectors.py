"""Near-duplicate embeddings through product quantisation.

Vectors are scaled to length 1 and filed under the nearest of a set of coarse
centroids. What the centroid leaves over is cut into subspaces, and each part is
coded by the nearest of 256 learned values. To search, a vector visits the lists
nearest to it, adds up table entries for the codes there and keeps those whose distance
could still be small enough, given how far each code is from its vector. The exact
cosine in double precision then decides.

Codes lose no pair, as their own error is known. Two vectors in different lists have the
border between them, so one of the two is no farther from it than half their distance;
that half, at the greatest distance of a link, is the reach. Lists with their border out
of reach are never visited. Of the others, a vector visits the ``PROBES`` nearest and all
whose centroid is within twice the distance of a link: in a dense group very many lists
are near, and their members do link. As lists grow in number with the table, the part of
it that a vector visits falls. Without a number of probes all lists within reach are
visited, which is proven to find every link but compares a fixed part of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.components import connected_components
from flatload.llm.tables import read_table, written

#: Vectors that centroids and codes are learned from, at most.
TRAINING_VECTORS = 20_000

SUBSPACES, CODES = 8, 256

#: Nearest lists that a vector visits. For pairs at a cosine of 0.95, 16 found 99.9% among 4,096 lists.
PROBES = 32

#: Members of a list, and visitors to it, that are compared in one group, on average; more are split.
BLOCK = 4_000


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * x @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)


def _centres(x: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from a fixed random start."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        home = _nearest(x, centres)
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


class Index:
    """Coarse centroids and subspace codes; its size is bounded by their number.

    ``least`` is the smallest cosine of a link. Without ``probes`` the search is complete.
    """

    def __init__(self, sample: np.ndarray, lists: int, least: float, probes: int | None = None):
        self.probes = probes
        self.dense = 4 * (2 - 2 * least)
        # Distance from the border of a list within which a vector visits it, and a margin for rounding.
        self.reach = np.sqrt(2 - 2 * least) / 2 + 1e-6
        self.coarse = _centres(sample, lists)
        rest = sample - self.coarse[_nearest(sample, self.coarse)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_centres(rest[:, p], CODES, 6) for p in self.parts]
        norms = (self.coarse**2).sum(axis=1)
        apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * self.coarse @ self.coarse.T, 0))
        self.apart = np.where(apart > 0, apart, np.inf)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's own list, and which lists it visits."""
        near = 2 * x @ self.coarse.T - (self.coarse**2).sum(axis=1)
        home = near.argmax(axis=1)
        visited = near.max(axis=1)[:, None] - near <= 2 * self.reach * self.apart[home]
        if self.probes and self.probes < len(self.coarse):
            last = np.partition(near, -self.probes, axis=1)[:, -self.probes]
            # The squared distance of a vector of length 1 from a centroid is 1 - near.
            visited &= near >= np.minimum(last, 1 - self.dense)[:, None]
        visited[np.arange(len(x)), home] = True
        return home, visited

    def encode(self, x: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of one list's vectors, and each one's distance from its code."""
        rest = x - self.coarse[home]
        codes = np.stack([_nearest(rest[:, p], book) for p, book in zip(self.parts, self.books)], axis=1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return codes, np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def distances(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every ``x`` to every coded vector, summed from tables."""
        rest = x - self.coarse[home]
        total = np.zeros((len(x), len(codes)))
        for i, (p, book) in enumerate(zip(self.parts, self.books)):
            table = ((rest[:, p][:, None] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def unit_vectors(column: pd.Series, width: int) -> np.ndarray:
    """Vectors in double precision, scaled to length 1; rows of another width or without a direction are NaN."""
    out = np.full((len(column), width), np.nan)
    for i, v in enumerate(column):
        if v is not None and len(v) == width:
            out[i] = np.asarray(v, float)
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(axis=1, keepdims=True)
        out /= np.sqrt((out**2).sum(axis=1, keepdims=True))
    out[~np.isfinite(out).all(axis=1)] = np.nan
    return out


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of every ``a`` with those of ``b``; a group's label is its smallest member."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(index: Index, least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Search one list, or a block of it, for all vectors that visit it."""
    farthest = np.sqrt(2 - 2 * least) + 1e-9

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        home = int(key[0])
        x = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
        ids, copies, filed = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["filed"].to_numpy()
        members, guests = np.flatnonzero(filed), np.flatnonzero(~filed)
        links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        if len(members) and len(guests):
            codes, error = index.encode(x[members], home)
            visits = index.visits(x[members])[1]
            homes = index.visits(x[guests])[0]
            for at in range(0, len(guests), 256):
                asking = guests[at : at + 256]
                near = index.distances(x[asking], home, codes) <= farthest + error
                a, b = np.nonzero(near)
                exact = np.einsum("ij,ij->i", x[asking[a]], x[members[b]]) >= least
                a, b = a[exact], b[exact]
                other = ids[asking[a]] != ids[members[b]]
                a, b = a[other], b[other]
                links += np.bincount(asking[a], copies[members[b]], len(rows)).astype(np.int64)
                # The other side counts the pair itself if it visits this vector's list.
                unseen = ~visits[b, homes[at + a]]
                links += np.bincount(members[b[unseen]], copies[asking[a[unseen]]], len(rows)).astype(np.int64)
                labels = _united(labels, asking[a], members[b])
        # A vector can be here twice, as a member and as a guest; its id ties the two together.
        linked = np.flatnonzero((links > 0) | (labels != np.arange(len(rows))))
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[labels[linked]]})

    return run


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95, probes: int | None = PROBES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers. Vectors with
    a cosine of ``least`` or more are linked; a component's smallest id is kept. With
    ``probes=None`` the search is proven complete, at quadratic cost. Equal
    vectors are compared once and counted as often as they occur. Vectors that are
    null, zero, of another width than most or hold null or non-finite numbers link
    with nothing. Repeated ids give one row each.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    widths = rows.groupBy(F.size("embedding").alias("width")).count().where("width > 0")
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 1

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_vectors(batch["embedding"], width)
            vectors = [u.tobytes() if np.isfinite(u).all() else None for u in units]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": vectors})

    units = written(rows.mapInPandas(scaled, "vec_id long, vector binary"), "unit-vectors")
    known = units.where("vector is not null")
    kinds = written(known.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-kinds")
    count = kinds.count()
    if count:
        part = TRAINING_VECTORS / count
        sample = kinds.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1, part) * 1_000_000)).orderBy("id").toPandas()
        sample = kinds.limit(1).toPandas() if sample.empty else sample
        data = np.frombuffer(b"".join(sample["vector"]), float).reshape(len(sample), -1)
        index = Index(data, max(1, min(4096, round(count**0.5), len(data))), least, probes)
        compared = _linked(kinds, index, least)
    else:
        compared = kinds.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    compared = written(compared, "vector-links")
    links = compared.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = kinds.join(links, F.col("id") == F.col("linked"), "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    found = units.join(named, F.col("vector") == F.col("of"), "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _dealt(homes: DataFrame) -> DataFrame:
    """Every list's members and guests in groups of bounded size; each member meets each guest once.

    ``homes`` has ``id``, ``copies``, ``vector``, ``home`` and ``visited``. Members are
    dealt into blocks and guests into parts, each by their own number, as a small list
    between near vectors can have very many guests.
    """
    asked = homes.select("id", "copies", "vector", "home", F.explode("visited").alias("list"))
    # One row for each list at most, so its size is bounded by the index. Members visit their own list.
    share = lambda count: F.greatest(F.lit(1), F.ceil(count / BLOCK)).cast("long")
    sizes = asked.groupBy("list").agg(share(F.count_if(F.col("home") == F.col("list"))).alias("blocks"), share(F.count("*")).alias("parts"))
    columns = ["list", "block", "part", "id", "copies", "vector", "filed"]
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    members = homes.join(F.broadcast(sizes), F.col("home") == F.col("list"))
    members = members.select("*", one("blocks").alias("block"), every("parts").alias("part"), F.lit(True).alias("filed")).select(*columns)
    guests = asked.join(F.broadcast(sizes), "list")
    guests = guests.select("*", every("blocks").alias("block"), one("parts").alias("part"), F.lit(False).alias("filed")).select(*columns)
    return members.unionByName(guests)


def _linked(kinds: DataFrame, index: Index, least: float) -> DataFrame:
    """Links of every vector and the root of its group, as found list by list."""
    shared = kinds.sparkSession.sparkContext.broadcast(index)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                home, visited = shared.value.visits(np.frombuffer(b"".join(part["vector"]), float).reshape(len(part), -1))
                yield part.assign(home=home, visited=[np.flatnonzero(v) for v in visited])

    homes = written(kinds.mapInPandas(filed, "vector binary, id long, copies long, home long, visited array<long>"), "filed-vectors")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(shared.value, least)(key, rows)

    return _dealt(homes).groupBy("list", "block", "part").applyInPandas(run, "id long, links long, root long")


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and standing of every embedding at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings", "vec_id", "embedding"))

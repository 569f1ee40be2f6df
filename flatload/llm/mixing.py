"""Mix document sources to target weights along a training curriculum.

Every source has a weight schedule: a line through ``(progress, weight)`` knots,
progress running from 0 (start of training) to 1 (end). The integral of the line
is the source's share of the whole mix; its shape says when the words are wanted.
A source's documents stand in a fixed pseudo-random order. The words before a
document, as a part of the source's target, are looked up in the integrated
schedule, and the progress at which demand reaches them is the document's
training position. Sorting by position gives the training order.

Targets are water-filled: no source gives more than ``max_repeats`` times its own
size, and what it cannot give is shared out among the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatload.llm.tables import WORD, read_table, written

#: Documents per window when word counts are summed up in order.
ROWS_PER_RUN = 20_000

#: Shapes a weight of 1 can take over training: early, even and late sources.
SHAPES = ([(0.0, 1.5), (1.0, 0.5)], [(0.0, 1.0), (1.0, 1.0)], [(0.0, 0.5), (0.5, 0.75), (1.0, 2.0)])


def source_targets(sources: DataFrame, total: Column, max_repeats: float) -> DataFrame:
    """Add ``target``, the words to take, to rows of ``source_size`` and ``share``.

    The window runs over one row per source. Sources are ordered by the fill
    level at which they reach their limit; the level of the mix follows from the
    sources that lie below theirs. Sources with no share or no words get 0.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = F.when(F.col("share") > 0, limit / F.col("share")).otherwise(F.lit(0.0))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    given = F.when(F.col("share") > 0, limit).otherwise(F.lit(0.0))
    ranked = (
        sources.withColumn("full_at", level)
        .withColumn("given", given)
        .withColumn("wanted", total)
        .withColumn("given_before", F.coalesce(F.sum("given").over(before), F.lit(0.0)))
        .withColumn("share_left", F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("wanted") - F.col("given_before")) / F.nullif(F.col("share_left"), F.lit(0.0)))
    )
    # The first source that its own level does not fill sets the level for all after it.
    final = F.max(F.when((F.col("share") > 0) & (F.col("level") <= F.col("full_at")), F.col("level"))).over(everything)
    target = F.least(F.col("given"), F.coalesce(final, F.lit(float("inf"))) * F.col("share"))
    return ranked.withColumn("target", F.when(F.col("share") > 0, F.greatest(target, F.lit(0.0))).otherwise(0.0)).drop(
        "full_at", "given", "wanted", "given_before", "share_left", "level"
    )


def _integrated(knots: Column) -> Column:
    """The schedule's line pieces, each with the area before and up to its end."""
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(knots) - 1),
        lambda i: F.struct(
            F.get(knots, i - 1)["at"].alias("start"),
            F.get(knots, i - 1)["weight"].alias("weight"),
            ((F.get(knots, i)["weight"] - F.get(knots, i - 1)["weight"]) / (F.get(knots, i)["at"] - F.get(knots, i - 1)["at"])).alias("slope"),
            ((F.get(knots, i)["weight"] + F.get(knots, i - 1)["weight"]) / 2 * (F.get(knots, i)["at"] - F.get(knots, i - 1)["at"])).alias("area"),
        ),
    )
    return F.transform(
        pieces,
        lambda piece, i: piece.withField(
            "before", F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda total, p: total + p["area"])
        ),
    )


def _progress_at(area: Column, pieces: Column) -> Column:
    """The progress at which the integrated schedule reaches ``area``."""
    reached = F.filter(pieces, lambda p: p["before"] <= area)
    piece = F.get(reached, F.size(reached) - 1)
    rest = area - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.when(rest <= 0, piece["start"]).otherwise(
        F.least(piece["start"] + 2 * rest / (piece["weight"] + root), F.lit(1.0))
    )


def schedule_documents(sizes: DataFrame, schedules: DataFrame, total_share: float, max_repeats: int = 2) -> DataFrame:
    """Training positions of every document.

    ``sizes`` is as from ``document_sizes``; ``schedules`` has
    ``source`` and ``knots``, an array of ``(at, weight)`` with ``at`` rising from
    0 to 1. The mix takes ``total_share`` times all words. Returns ``doc_id``,
    ``text_key``, ``source``, ``size``, ``source_size``, ``target`` and ``positions``: one
    training position for each time the document is used, none if it is left out.

    A document is used whole. Its copy counts as wanted when the middle of its
    words lies within the target, so a source misses its target by half a document
    at most. Null sources are a source of their own; a source without a schedule
    is left out; null sizes count as 0, and empty documents are never used.
    Rows that repeat both id and text are placed side by side.
    """
    rows = sizes.select("doc_id", "text_key", "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"))
    rows = written(rows.withColumn("place", F.xxhash64("doc_id", "text_key")), "mix-sizes")
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    # Runs are ranges of the place, so the order within a source does not depend on their number.
    run = F.floor((F.shiftrightunsigned("place", 1).cast("double")) / F.lit(2.0**63) * runs).cast("long")
    rows = rows.withColumn("run", run)

    run_sizes = rows.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = run_sizes.withColumn("run_start", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)))

    per_source = run_sizes.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    shares = schedules.select(F.col("source").alias("of"), _integrated(F.col("knots")).alias("pieces"))
    shares = shares.withColumn("share", F.aggregate("pieces", F.lit(0.0), lambda total, p: total + p["area"]))
    per_source = per_source.join(shares, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    per_source = per_source.withColumn("share", F.coalesce("share", F.lit(0.0)))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    targets = source_targets(per_source, total, max_repeats)
    facts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("s.run").alias("of_run"), "run_start", "source_size", "target", "pieces", "share"
    )

    within = Window.partitionBy("source", "run").orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("words_before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        facts, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("of_run"))
    )
    middle = F.col("run_start") + F.col("words_before") + F.col("size") / 2
    uses = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: middle + i * F.col("source_size"))
    wanted = F.filter(uses, lambda at: (at <= F.col("target")) & (F.col("size") > 0))
    positions = F.transform(wanted, lambda at: _progress_at(at / F.col("target") * F.col("share"), F.col("pieces")))
    return placed.select(
        "doc_id", "text_key", "source", "size", "source_size", "target", F.coalesce(positions, F.array().cast("array<double>")).alias("positions")
    )


def mix_documents(documents: DataFrame, schedules: DataFrame, total_share: float, max_repeats: int = 2) -> DataFrame:
    """The documents of the mix in training order, each as often as it is used.

    Keeps the input's columns. The order is a range sort by training position, so
    every written file covers one stretch of training. Documents that share an id, or
    have none, are told apart by source and text; rows equal in all three are used alike.
    """
    scheduled = schedule_documents(document_sizes(documents), schedules, total_share, max_repeats)
    # Structs are equal where the same fields are null.
    used = scheduled.select(F.struct("doc_id", "source", "text_key").alias("mixed_id"), "positions").dropDuplicates(["mixed_id"])
    used = used.select("mixed_id", F.explode("positions").alias("mixed_at"))
    rows = documents.select(F.struct("doc_id", "source", F.xxhash64("text").alias("text_key")).alias("key"), F.struct("*").alias("document"))
    joined = rows.join(used, F.col("key") == F.col("mixed_id"))
    return joined.repartitionByRange("mixed_at", "mixed_id").sortWithinPartitions("mixed_at", "mixed_id").select("document.*")


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``source`` and ``size``, the number of words (null text: 0)."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def alternating_schedules(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Schedules for all sources in code-point order, null last.

    Weights and curriculum shapes repeat along the order. The ranking window runs
    over one row per source.
    """
    ranked = documents.select("source").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    shapes = F.array(*(F.array(*(F.struct(F.lit(at).alias("at"), F.lit(w).alias("weight")) for at, w in shape)) for shape in SHAPES))
    weight = F.get(F.array(*map(F.lit, weights)), F.col("rank") % len(weights))
    shape = F.get(shapes, F.col("rank") % len(SHAPES))
    knots = F.transform(shape, lambda k: F.struct(k["at"].alias("at"), (k["weight"] * weight / _area(shape)).alias("weight")))
    return ranked.select("source", knots.alias("knots"))


def _area(knots: Column) -> Column:
    return F.aggregate(_integrated(knots), F.lit(0.0), lambda total, p: total + p["area"])


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix uses each document, in order of first use.

    The mix takes 150% of all words. ``taken`` counts the words it takes from a
    document, repeats included; documents that are left out come last.
    """
    documents = read_table(spark, base_dir, "documents", "doc_id", "source", "text")
    sizes = written(document_sizes(documents), "mix-documents")
    scheduled = schedule_documents(sizes, alternating_schedules(sizes), 1.5)
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    result = scheduled.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions", first.alias("first")
    )
    return result.repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id").drop("first")

"""Mixes sources to target shares along a curriculum.

Each source is given a number of words to train on.  Its documents, in a fixed
random order, are laid end to end and repeated until that number is reached.
Where a word stands in this row is its source's cumulative demand; inverting
the integral of the source's weight schedule turns it into a training position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import repeats, stored

WEIGHTS = (5.0, 2.0, 1.0)

#: Weight of a source at the start and at the end of training relative to its mean, repeating like WEIGHTS.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))

_GROUP_ROWS = 2_000


def _level(total: float, rest: Callable[[float], tuple[float, float]]) -> float:
    """Words for each unit of weight, such that sources filled to their limits and all others take `total`.

    `rest` gives, for a level, the limits of the sources it fills, summed, and
    the weight of the others.
    """
    level = 0.0
    while True:
        taken, weight = rest(level)
        if not weight or (total - taken) / weight <= level:
            return level
        level = (total - taken) / weight


def shares(sizes: Sequence[int], weights: Sequence[float], repeats: float) -> list[float]:
    """Splits the sum of `sizes` by weight, none above `repeats` times its size.

    What a full source cannot take is shared again by weight among the rest.
    """
    limits = [(float(repeats * size), w) for size, w in zip(sizes, weights)]
    level = _level(float(sum(sizes)), lambda x: (sum(most for most, w in limits if x * w > most), sum(w for most, w in limits if x * w <= most)))
    return [min(level * w, most) for most, w in limits]


def _plan(sized: DataFrame, weights: Sequence[float], schedules: Sequence[tuple[float, float]], repeats: float) -> DataFrame:
    """A row for each source: its number by name, size, target as by `shares`, parts and schedule."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranked = stored(totals.orderBy(F.col("source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place are the number of its partition, the lower 33 count the rows within.
    part = F.shiftright("place", 33)
    before, firsts = 0, []
    for number, rows in sorted(map(tuple, ranked.groupBy(part).count().collect())):
        firsts += [F.lit(number), F.lit(before)]
        before += rows
    first = F.create_map(*firsts)[part] if firsts else F.lit(0)
    turn = lambda values: F.get(F.array(*[F.lit(float(x)) for x in values]), (F.col("source_no") % len(values)).cast("int"))
    plan = ranked.withColumn("source_no", (first + F.col("place").bitwiseAND((1 << 33) - 1)).cast("long"))
    plan = plan.withColumns({"weight": turn(weights), "most": (F.col("source_size") * repeats).cast("double")})

    def rest(level: float) -> tuple[float, float]:
        full = F.col("weight") * level > F.col("most")
        return tuple(x or 0.0 for x in plan.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first())

    level = _level(float(plan.agg(F.sum("source_size")).first()[0] or 0), rest)
    target = F.least(F.col("weight") * level, "most")
    return plan.select(
        F.col("source").alias("name"),
        "source_no",
        "source_size",
        target.alias("target"),
        F.rint(target).cast("long").alias("goal"),
        F.greatest(F.floor(F.col("n") / _GROUP_ROWS), F.lit(1)).alias("groups"),
        turn([a for a, _ in schedules]).alias("start"),
        turn([b for _, b in schedules]).alias("end"),
    )


def _moment(share: Column, start: Column, end: Column) -> Column:
    """The time by which a weight running from `start` to `end` has used up `share` of its integral."""
    tilt = end - start
    return F.when(tilt == 0, share).otherwise(F.abs((F.sqrt(start * start + (end * end - start * start) * share) - start) / tilt))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[tuple[float, float]] = SCHEDULES, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of each document and when: one row per row of `docs`.

    Columns: doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted), positions (the training times in [0, 1) at which
    its copies begin, empty if it is left out) and row_hash (of text and source).  A null text has size 0.
    Sources are ranked by name, null last, and take `weights` and `schedules`
    in turn.  The last document of a source may be taken in part.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.alias("size"), F.xxhash64(id_col, F.lit(17)).alias("draw"), F.xxhash64(text_col, source_col).alias("row_hash")))
    plan = _plan(sized, weights, schedules, repeats)
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name").withColumn("part", F.pmod("draw", "groups"))
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("own"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source_no", "part").orderBy("draw", "doc_id", "size", "row_hash").rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.join(parts, ["source_no", "part"]).withColumn("before", F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    laid = laid.withColumn("rounds", rounds).withColumn("part_taken", F.greatest(F.lit(0), F.least("size", F.col("goal") - F.col("rounds") * F.col("source_size") - F.col("before"))))
    copies = F.col("rounds") + (F.col("part_taken") > 0).cast("long")
    begins = F.transform(
        F.when((F.col("size") > 0) & (copies > 0), F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda k: _moment((k * F.col("source_size") + F.col("before")) / F.col("goal"), F.col("start"), F.col("end")),
    )
    return laid.select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + F.col("part_taken")).cast("long").alias("taken"), begins.alias("positions"), "row_hash")


def by_position(mixed: DataFrame) -> DataFrame:
    """The mix with each document's first position, range-sorted by it; documents left out come last."""
    return mixed.withColumn("position", F.try_element_at("positions", F.lit(1))).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_set(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents in training order: a row with all their columns and a position for each copy.

    A column of `docs` named position gives way to the new one.  Rows that
    repeat id, text and source are each trained on; all show the columns of one.
    """
    mixed = stored(mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options))
    copies = mixed.select(F.col("doc_id").alias("_copied_id"), F.col("row_hash").alias("_copied_hash"), F.explode("positions").alias("position"))
    docs = docs.drop("position")
    if repeats(mixed, "doc_id", "row_hash"):
        docs = docs.dropDuplicates([id_col, text_col, source_col])
    same = F.col(id_col).eqNullSafe(F.col("_copied_id")) & (F.xxhash64(text_col, source_col) == F.col("_copied_hash"))
    return docs.join(copies, same).drop("_copied_id", "_copied_hash").orderBy("position")

"""Mixing sources to target weights along a training schedule.

Each source has a weight at the start and at the end of training, with a
straight line between.  Its mean weight sets how many words the mix takes
from it; no source is repeated more than ``max_repeats`` times.  The schedule
sets when: the share of a source's words that training has asked for by a
time t is the integral of its line, and inverting that gives each document
the time at which it is due.  Sorting by this time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.text import whole, written

#: Weights at the start and end of training, dealt to the sources in order of name and repeated.
SCHEDULE = [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)]


def source_targets(sizes: DataFrame, schedule: list[tuple[float, float]], max_repeats: float) -> DataFrame:
    """One row per source: its size, its target in words and the slope of its schedule.

    ``sizes`` has one row per source (``source``, ``source_size``).  Every
    source gets its weight's share of all words; what exceeds its cap goes to
    the others by weight until none is above.  With the sources sorted by
    cap per weight, the common level is the largest one that leaving a prefix
    at its caps gives, so one pass over the sources settles it.
    """
    starts, ends = (F.array(*[F.lit(float(w[i])) for w in schedule]) for i in (0, 1))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = sizes.withColumn("turn", (turn % len(schedule)).cast("int"))
    weighed = ranked.select(
        "source", "source_size",
        ((F.get(starts, "turn") + F.get(ends, "turn")) / 2).alias("weight"),
        ((F.get(starts, "turn") - F.get(ends, "turn")) / (F.get(starts, "turn") + F.get(ends, "turn"))).alias("slope"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"),
    )
    every = Window.partitionBy()
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("total", F.sum("source_size").over(every)).withColumn("level", (F.col("total") - before) / rest)
    target = F.least(F.col("cap"), F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"), "slope")


def due(share: Column, slope: Column) -> Column:
    """The time in 0..1 by which the schedule has asked for ``share`` of a source's words.

    The share asked for by t is (1 + s) t - s t^2 for slope s; this is its inverse.
    """
    b = 1 + slope
    return F.when(slope == 0, share).otherwise((b - F.sqrt(F.greatest(b * b - 4 * slope * share, F.lit(0.0)))) / (2 * slope) + 0.0)


def plan_mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", carry: list[str] | None = None,
    schedule: list[tuple[float, float]] = SCHEDULE, max_repeats: float = 3.0, slice_rows: int = 100_000,
) -> DataFrame:
    """Each row with ``size``, ``source_size``, ``target``, ``taken`` and ``position``.

    ``doc`` holds the carried columns (all by default).  The mix reads a source's documents in an order drawn by hash, as
    often as its target asks; the document at the end of the target is taken
    in part, so a source's words meet its target exactly.  ``position`` is
    the time at which the document is first due, NULL if it isn't taken.

    A source may hold any share of the rows: running totals are formed within
    slices of the hash order, and then over the slices.  A NULL text has no
    words; rows with a NULL source are one source; repeated rows each count;
    an empty table gives an empty plan.
    """
    body = whole(docs[text])
    sized = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"), docs[source].alias("source"),
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"),
        F.xxhash64(docs[doc_id], body).alias("draw"),
    )
    narrow = written(sized.select("source", "size", "draw"), "sizes")
    slices = max(1, -(-narrow.count() // slice_rows)) * 16
    part = F.floor((F.col("draw") / 2.0**64 + 0.5) * slices).cast("int")
    sums = written(narrow.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), schedule, max_repeats)
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    plan = offsets.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    plan = plan.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "ahead", "source_size", "target", "slope")
    plan = written(plan, "slice-plan")  # so that Spark knows its size and, where that is small, need not shuffle the documents again
    placed = sized.withColumn("part", part)
    within = Window.partitionBy("source", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    start, size, goal = F.col("ahead") + F.col("inner"), F.col("source_size"), F.floor("target")
    rounds = F.when(size > 0, F.floor(goal / size)).otherwise(0)
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), goal - rounds * size - start))
    return joined.select(
        "doc", "size", "source_size", "target", taken.cast("bigint").alias("taken"), "slope", start.alias("start"), "draw",
    ).select(
        "doc", "size", "source_size", "target", "taken", "slope", "start", "draw",
        F.when(F.col("taken") > 0, due(F.least(F.col("start") / F.col("target"), F.lit(1.0)), F.col("slope"))).alias("position"),
    )


def drawn(plan: DataFrame) -> DataFrame:
    """Every copy of a planned document that the mix takes, in training order.

    Each row of the plan comes once per round of its source, with ``at``, the
    time at which this copy is due, and ``words``, how many of its words the
    mix takes: all of them but in the copy at the end of the target.
    """
    size, copy = F.col("size"), F.col("copy")
    each = plan.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / size).cast("int") - 1)))
    share = F.least((copy * F.col("source_size") + F.col("start")) / F.col("target"), F.lit(1.0))
    timed = each.withColumns({"at": due(share, F.col("slope")), "words": F.least(size, F.col("taken") - copy * size)})
    # Where documents are due at the same time, their draw decides, so that reruns agree.
    return timed.orderBy("at", "draw")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, each as often as it is taken.

    Documents are kept whole: the one at the end of a source's target comes
    once more if at least half of it is wanted.  Texts without words are not
    part of the mix.
    """
    return drawn(plan_mix(docs, **options)).where("2 * words >= size").select("doc.*")

"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix in words.  A source smaller than its share
is repeated: complete epochs take every document, and the rest of the share is
drawn by Efraimidis and Spirakis' method.  Every document gets an exponential
key divided by its quality weight, and the documents with the smallest keys are
taken until their sizes add up to what is missing.

Everything is built-in DataFrame functions.  Whether a document is drawn follows
from its own key and one row per source, so texts are never shuffled or sorted;
the row per source is found from sums over narrow ranges of keys and a sort of
the one range in which the source's share ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import written

# Keys are summed in ranges whose ends differ by a factor of e^(1/512), about 0.2 %.
_RANGES = 512


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def plainness(text: str = "text") -> Column:
    """A quality weight from 1 down to about 0.01: less the more symbols a text holds."""
    length = F.greatest(F.length(text), F.lit(1))
    symbols = length - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(1 / (1 + 100 * symbols / length), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn,
    repeating.  Together they get ``share`` of all sizes; none gets more than
    ``max_epochs`` times its size, and what it cannot take goes to the others by
    weight.  So each target is the smaller of its cap and weight x level, where
    the level is found by going through the sources in order of cap / weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sizes.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)))
    capped = weighted.withColumn("cap", F.col("source_size") * max_epochs).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = capped.withColumn("level", rest / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(level["level"] * F.col("weight"), F.col("cap").cast("double")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: int = 3, seed: int = 0,
    text: str = "text", source: str = "source", quality: Column | None = None,
) -> DataFrame:
    """Documents with ``size`` (words), ``source_size``, ``target`` and ``times``.

    ``times`` says how often the mix takes the document, ``max_epochs`` at most.
    What a source contributes differs from its target by half a document at
    most.  ``quality`` is a positive weight (default: :func:`plainness`); it
    raises the chance to be drawn.  Draws depend on the seed and the document
    alone, so reruns agree; rows repeated exactly are drawn together.  A null
    text has size 0; null sources form one source.  Columns named like a result
    are replaced.
    """
    results = ["size", "source_size", "target", "times"]
    docs = docs.drop(*results)
    uniform = (F.xxhash64("doc_id", text, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / float(1 << 52)
    key = -F.log(uniform) / (plainness(text) if quality is None else quality)
    keyed = docs.withColumns({"size": word_count(text), "__key": key})
    keyed = keyed.withColumn("__range", F.floor(F.log("__key") * _RANGES))
    narrow = written(
        keyed.select(F.col(source).alias("source"), "size", F.col("__key").alias("key"), F.col("__range").alias("range")), "mix-keys"
    )
    sums = written(narrow.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = written(plan, "mix-plan")
    same = lambda x, y: x["source"].eqNullSafe(y["source"])
    upto = Window.partitionBy("source").orderBy("range")
    running = sums.withColumn("upto", F.sum("size").over(upto))
    last = (
        running.join(plan, same(running, plan)).where("rest > 0 AND upto >= rest").groupBy(running["source"])
        .agg(F.min(F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "rest")).alias("end"))
        .select("source", "end.*")
    )
    last = written(last, "mix-ends")
    inside = narrow.join(last, same(narrow, last) & (narrow["range"] == last["range"])).select(
        narrow["source"], "key", "size", "before", "rest"
    )
    in_order = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        inside.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .where("middle <= rest").groupBy("source").agg(F.max("key").alias("cut"))
    )
    ends = last.join(cut, same(last, cut), "left").select(last["source"], F.col("range").alias("end_range"), "cut")
    rules = plan.join(ends, same(plan, ends), "left").select(
        plan["source"].alias("__source"), "source_size", "target", "epochs", "end_range", "cut"
    )
    rules = written(rules, "mix-rules")
    drawn = (F.col("__range") < F.col("end_range")) | ((F.col("__range") == F.col("end_range")) & (F.col("__key") <= F.col("cut")))
    times = F.col("epochs") + F.when(drawn, 1).otherwise(0)
    return keyed.join(rules, F.col(source).eqNullSafe(F.col("__source")), "left").select(
        *docs.columns, "size", "source_size", "target", times.cast("bigint").alias("times")
    )

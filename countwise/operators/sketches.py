"""One-pass, bounded-memory summaries of token streams and value columns.

* Distinct tokens: HyperLogLog++ (``approx_count_distinct``); each task keeps
  one packed register array, so the shuffle carries one small buffer per task.
* Heavy hitters: the Misra-Gries summary with ``k = ceil(1 / error)``
  counters.  Each task splits its own lines into tokens in Arrow batches,
  summarises them and emits at most ``k`` counters plus its token count;
  summing the per-task counters keeps every undercount below
  ``tokens_in_task / (k + 1)``, so the total undercount stays below
  ``error * N`` (the merge rule of mergeable summaries, Agarwal et al. 2012).
  The merged summaries are checkpointed, so the text is read once.
* Quantiles: Greenwald-Khanna style ``percentile_approx`` per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions.text import tokens
from countwise.session import checkpoint_root


def approx_distinct_tokens(df: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog++ estimate of the distinct tokens.

    ``rsd = 0.01`` selects 2^14 six-bit registers (about 13 KB per task, one
    packed buffer per task in the shuffle), a standard error near 0.8%.  The
    estimate depends only on the set of tokens, not on order or partitioning.
    """
    words = df.select(F.explode(tokens(line_col)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def _token_splitter():
    # Built in a factory so that functions shipped to Python workers carry it
    # by value and executors need only pyarrow, not this package.
    def arrow_tokens(lines: pa.Array) -> pa.Array:
        """The space-separated tokens of an Arrow string array, flattened.

        The same rule as :func:`countwise.functions.text.tokens`: trailing
        empty tokens dropped, the empty line one empty token, a spaces-only or
        null line none.
        """
        trimmed = pc.utf8_rtrim(lines, characters=" ")
        spaces_only = pc.and_(pc.not_equal(lines, ""), pc.equal(trimmed, ""))
        keep = pc.and_(pc.is_valid(lines), pc.invert(pc.fill_null(spaces_only, False)))
        return pc.list_flatten(pc.split_pattern(pc.filter(trimmed, keep), " "))

    return arrow_tokens


arrow_tokens = _token_splitter()


def _misra_gries(k: int):
    """Per-task Misra-Gries summary of the tokens of Arrow batches of lines."""

    split = _token_splitter()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], pa.string())
        counts = pa.array([], pa.int64())
        seen = 0
        for batch in batches:
            words = split(batch.column(0).cast(pa.string()))
            seen += len(words)
            if len(words) == 0:
                continue
            vc = pc.value_counts(words)
            table = pa.table(
                {
                    "word": pa.concat_arrays([keys, vc.field("values").cast(pa.string())]),
                    "n": pa.concat_arrays([counts, vc.field("counts").cast(pa.int64())]),
                }
            )
            merged = table.group_by("word").aggregate([("n", "sum")])
            keys = merged.column("word").combine_chunks()
            counts = merged.column("n_sum").combine_chunks()
            if len(keys) > k:
                # Subtract the (k+1)-th largest counter from all, keep the positive ones.
                nth = pc.partition_nth_indices(pc.negate(counts), pivot=k)
                cut = counts[nth[k].as_py()].as_py()
                reduced = pc.subtract(counts, pa.scalar(cut, pa.int64()))
                keep = pc.greater(reduced, 0)
                keys, counts = pc.filter(keys, keep), pc.filter(reduced, keep)
        # A row with a null word carries the number of tokens the task saw.
        keys = pa.concat_arrays([keys, pa.array([None], pa.string())])
        counts = pa.concat_arrays([counts, pa.array([seen], pa.int64())])
        yield pa.RecordBatch.from_arrays([keys, counts], names=["word", "approx_count"])

    return summarise


def heavy_hitters(df: DataFrame, line_col: str = "line", share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``word, approx_count`` of tokens holding at least ``share`` of all tokens.

    Every token with a true count of at least ``share * N`` is returned, none
    below ``(share - error) * N``, and counts are low by at most ``error * N``.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    k = math.ceil(1.0 / error)
    # Whole lines go to the summaries, which split them with Arrow compute.
    summaries = df.select(line_col).mapInArrow(_misra_gries(k), "word string, approx_count long")
    merged = summaries.groupBy("word").agg(F.sum("approx_count").alias("approx_count"))
    # The merged summaries (at most k rows per task) are written once to the
    # checkpoint folder, so the text is read and summarised a single time;
    # N is the sum of the tasks' token counts carried in the null-word row.
    checkpoint_root(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.select(
        F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("approx_count"))), F.lit(0))
    ).first()[0]
    return merged.filter(F.col("word").isNotNull() & (F.col("approx_count") >= F.lit((share - error) * total)))


def grouped_quantiles(
    df: DataFrame, value_col: str, by: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """``by, p, value``: approximate quantiles per group, rank error about ``1/accuracy``."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = df.groupBy(by).agg(F.percentile_approx(value_col, probs, accuracy).alias("__q"))
    return summary.select(
        by,
        F.explode(F.arrays_zip(probs.alias("p"), F.col("__q").alias("value"))).alias("__pq"),
    ).select(by, F.col("__pq.p").alias("p"), F.col("__pq.value").alias("value"))

"""Count-first records: ``count,key1,key2,...`` lines and their merge.

A line is split at every comma with the JVM rule (leading and inner empty
fields kept, trailing ones dropped).  It is a valid record when its first
field, exactly as written, is an optional sign followed by ASCII digits whose
value fits a 32-bit signed integer; the remaining fields, in order, are the
composite key (possibly empty).  Everything else is set aside as a reject.

Merging is one ``groupBy`` on the array key with a partial sum in every scan
task, so a key carried by a tenth of all lines costs one shuffle row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.text import split_fields
from countwise.operators.ranking import top_k

RECORD_SEPARATOR = ","
# First field of a valid record: optional sign, then ASCII digits, nothing else.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"
LARGEST_COUNT = 2**31 - 1


def parse_count_records(df: DataFrame, line_col: str = "line", single_lines: bool = False) -> DataFrame:
    """Add ``valid``, ``count`` (int) and ``key`` (array<string>) to every row.

    With ``single_lines``, values that hold a line break are not valid: written to
    a text file, they would be read back as several lines.
    """
    staged = df.withColumn("__fields", split_fields(line_col, RECORD_SEPARATOR))
    fields = F.col("__fields")
    first = F.get(fields, 0)
    value = first.try_cast("int")
    valid = F.coalesce(first.rlike(COUNT_PATTERN) & value.isNotNull(), F.lit(False))
    if single_lines:
        valid &= ~F.col(line_col).rlike(r"[\r\n]")
    return (
        staged.withColumn("valid", valid)
        .withColumn("count", F.when(F.col("valid"), value))
        .withColumn("key", F.when(F.col("valid"), F.slice(fields, 2, F.size(fields) - 1)))
        .drop("__fields")
    )


def record_line(count: Column, key: Column) -> Column:
    """Format a record back into its line: the count, then the key fields, joined by commas."""
    return F.concat_ws(RECORD_SEPARATOR, F.concat(F.array(count.cast("string")), key))


def record_lines(merged: DataFrame) -> DataFrame:
    """``line``: the merged totals as valid records, whose counts add up to each total.

    A record's count is limited to 32 bits, so a larger total takes several.
    """
    whole, rest = F.call_function("div", F.col("count"), F.lit(LARGEST_COUNT)), F.col("count") % LARGEST_COUNT
    pieces = merged.select("key", whole.alias("whole"), rest.alias("rest"), F.explode(F.sequence(F.lit(0), F.abs(whole))).alias("piece"))
    pieces = pieces.where("piece > 0 OR rest <> 0 OR whole = 0")
    count = F.when(F.col("piece") == 0, F.col("rest")).otherwise(F.signum("whole").cast("bigint") * LARGEST_COUNT)
    return pieces.select(record_line(count, F.col("key")).alias("line"))


def concat_inputs(*dfs: DataFrame) -> DataFrame:
    """All rows of two or more inputs, duplicates kept (UNION ALL by column name)."""
    if len(dfs) < 2:
        raise ValueError("need at least two inputs")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def merge_counts(records: DataFrame, on_error: str = "skip") -> DataFrame:
    """``key, count, line``: total count per composite key over valid records.

    ``on_error='skip'`` leaves invalid lines out (see :func:`reject_records`
    to keep them aside); ``on_error='fail'`` stops the job at the first one.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if on_error == "fail":
        records = records.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("not a count record: "), F.coalesce(F.col("line"), F.lit("NULL"))))
            ),
        )
    merged = (
        records.filter(F.col("valid"))
        .groupBy("key")
        .agg(F.sum(F.col("count").cast("long")).alias("count"))
    )
    return merged.select("key", "count", record_line(F.col("count"), F.col("key")).alias("line"))


def reject_records(records: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "line")) -> DataFrame:
    """The rows that are not valid records, unchanged."""
    return records.filter(~F.col("valid")).select(*keep)


def top_keys(merged: DataFrame, k: int = 20) -> DataFrame:
    """``rank, key, count``: the ``k`` keys with the largest totals.

    Ties are broken by key: fields compared in turn by code point, a key that
    is a prefix of another first (Spark's array ordering).
    """
    ranked = top_k(merged, [F.col("count").desc(), F.col("key").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "key", "count")


def prefix_rollup(merged: DataFrame) -> DataFrame:
    """``depth, prefix, count``: totals for every leading part of the composite keys.

    Depth 0 is the grand total, depth 1 the totals per first field, and so
    on down to the full keys.  It works on the merged totals (one row per
    key), each of which contributes to its ``len(key) + 1`` prefixes.
    """
    prefixes = merged.select(
        F.posexplode(F.transform(F.sequence(F.lit(0), F.size("key")), lambda n: F.slice("key", 1, n))).alias(
            "depth", "prefix"
        ),
        "count",
    )
    return prefixes.groupBy(F.col("depth").cast("int").alias("depth"), "prefix").agg(
        F.sum("count").alias("count")
    )


def file_audit(records: DataFrame, by: str = "file_name") -> DataFrame:
    """``file_name, lines, valid, rejected, total``: how each input file fared in the merge.

    One partial-then-final aggregate per file; ``total`` is the sum of the
    counts of its valid records.
    """
    return records.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected"),
        F.coalesce(F.sum(F.col("count").cast("long")), F.lit(0)).alias("total"),
    )

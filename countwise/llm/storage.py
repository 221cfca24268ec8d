"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from countwise.session import run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This ends the lineage: a lost executor never repeats the work before it,
    and later joins see the table's true size.  The shuffle files of this work
    are dropped at once, so they do not fill the disks during later steps.
    """
    folder, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, None)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(folder)
    finally:
        if before is None:
            conf.unset(_DROP_SHUFFLES)
        else:
            conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

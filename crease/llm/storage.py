"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crease.session import shared_dir


def _written(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame) -> DataFrame:
    """Writes `df` under the shared folder and reads it back.

    Later steps then start from the files, so a lost executor costs them no
    recomputation of what came before.
    """
    return _written(df)[0]


class Latest:
    """The stored table of the latest round of a job; each new one replaces the one before.

    A round reads the table of the last round while its own is written.  Only
    then does the old one go, so a lost executor never needs a deleted file.
    """

    def __init__(self) -> None:
        self._made: str | None = None

    def stored(self, df: DataFrame) -> DataFrame:
        table, made = _written(df)
        if self._made is not None:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(self._made)
            path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._made = made
        return table


def repeats(df: DataFrame, *columns: str) -> bool:
    """Whether any two rows agree in all of `columns`."""
    return not df.groupBy(*columns).count().where("count > 1").isEmpty()

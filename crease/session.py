"""Session settings the jobs rely on.

Jobs that store tables or cut lineage write under the folder that the
cluster names in spark.checkpoint.dir, which every executor can reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by driver and executors."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return d


class Scratch:
    """Tables that a job needs only while it runs; leaving the `with` block deletes them.

    They are Parquet under the shared folder.  Wide rows take a small part of
    the room there that a checkpoint needs for them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame) -> DataFrame:
        """Writes `df` and reads it back."""
        path = os.path.join(shared_dir(self._spark), "rows", uuid.uuid4().hex)
        self._made.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *failure) -> None:
        conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for made in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(conf).delete(path, True)
        self._made.clear()


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Creates `database` if missing, under `location` or the shared folder.

    Returns the database name.  An existing database keeps its location.
    """
    if not spark.catalog.databaseExists(database):
        where = location or os.path.join(shared_dir(spark), "warehouse", f"{database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
    return database

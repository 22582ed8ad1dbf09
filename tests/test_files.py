"""Reading feed files: malformed lines, archive members and remote paths.  File contents are made up."""

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from crease.functions import hundredths_ratio
from crease.operators.deliveries import build_delivery_fact
from crease.operators.matches import build_match_dimension
from crease.schemas import RAW_COLUMNS


def _line(**values):
    return ",".join(str(values.get(c, "")) for c in RAW_COLUMNS)


def test_rounding_is_exact_for_large_operands(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(10**11, 10**13), rng.randrange(10**11, 10**13)) for _ in range(3000)] + [(1, 8), (3, 8)]
    got = spark.createDataFrame(rows, "a long, b long").select("a", "b", hundredths_ratio(F.col("a"), F.col("b"), 100).alias("r"))
    assert all(r["r"] == (2 * 10000 * r["a"] + r["b"]) // (2 * r["b"]) for r in got.collect())


BREAKS = "Old \"Oak\"\nGround, \r\nTown\r"

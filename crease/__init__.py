"""crease: ball-by-ball T20 cricket analytics on Spark.

The library turns a raw delivery feed into a star schema (a match dimension
and a delivery fact) and runs the reporting, audit and modelling jobs on top
of it.  Every job is a plain function from DataFrames to a DataFrame, built
from Spark's own column expressions so that Catalyst can prune, push down and
combine the work.
"""

__all__ = ["schemas"]

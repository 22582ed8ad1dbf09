"""One standard spelling for every team and ground, and names that may be misspelled.

Spellings that fold alike (case and white space aside) belong to one name, and
the most frequent of them is its standard.  A ground written without its city
takes the spelling of the same ground with a city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.quality import FOLD_SQL, fold_name
from crease.session import shared_dir

TEAM_COLUMNS = ("batting_team", "bowling_team")
PLAYER_COLUMNS = ("striker", "non_striker", "bowler")


def _standards(counted: DataFrame) -> DataFrame:
    """(folded, standard, rows): the most frequent spelling of each name; of equals, the first by code point."""
    return counted.groupBy("folded").agg(
        F.min(F.struct((-F.col("rows")).alias("n"), "spelling")).getField("spelling").alias("standard"),
        F.sum("rows").alias("rows"),
    )


def _with_cities(grounds: DataFrame) -> DataFrame:
    """(folded, standard) of grounds, those without a city spelled like their busiest namesake that has one."""
    has_city = F.col("folded").contains(",")
    namesakes = (
        grounds.filter(has_city)
        .groupBy(F.substring_index("folded", ",", 1).alias("folded"))
        .agg(F.min(F.struct((-F.col("rows")).alias("n"), F.col("folded").alias("full"), "standard")).getField("standard").alias("full_name"))
    )
    return grounds.join(namesakes, "folded", "left").select(
        "folded", F.when(has_city, F.col("standard")).otherwise(F.coalesce("full_name", "standard")).alias("standard")
    )


def name_standards(raw: DataFrame) -> DataFrame:
    """(kind, spelling, standard) of every team and ground spelling that is not the standard one.

    The feed is read once and reduced to counts per spelling before names are
    folded.  The result has a row per spelling and is checkpointed, so that the
    rewrite of the feed does not count again.
    """
    shared_dir(raw.sparkSession)
    pairs = raw.groupBy(*TEAM_COLUMNS, "venue").agg(F.count(F.lit(1)).alias("rows"))
    named = F.explode(
        F.array(
            *[F.struct(F.lit("team").alias("kind"), F.col(c).alias("spelling")) for c in TEAM_COLUMNS],
            F.struct(F.lit("venue").alias("kind"), F.col("venue").alias("spelling")),
        )
    )
    counted = (
        pairs.select(named.alias("name"), "rows")
        .select("name.*", "rows")
        .filter(F.col("spelling").isNotNull())
        .groupBy("kind", "spelling")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("folded", fold_name(F.col("spelling")))
        .checkpoint()
    )
    teams, grounds = counted.filter("kind = 'team'"), counted.filter("kind = 'venue'")
    standards = _standards(teams).select(F.lit("team").alias("kind"), "folded", "standard").unionByName(
        _with_cities(_standards(grounds)).select(F.lit("venue").alias("kind"), "folded", "standard")
    )
    return (
        counted.join(standards, ["kind", "folded"])
        .filter(F.col("spelling") != F.col("standard"))
        .select("kind", "spelling", "standard")
        .checkpoint()
    )


def standardize_names(raw: DataFrame) -> DataFrame:
    """The feed with standard spellings of teams and grounds; no row is added, dropped or merged.

    Running it on its own output changes nothing.  Missing names stay missing.
    """
    changes = name_standards(raw)
    out = raw
    for column in (*TEAM_COLUMNS, "venue"):
        kind = "team" if column in TEAM_COLUMNS else "venue"
        own = changes.filter(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("standard").alias("_standard"))
        out = out.join(own, column, "left").withColumn(column, F.coalesce("_standard", column)).drop("_standard")
    return out.select(*raw.columns)


def folded_names(raw: DataFrame) -> DataFrame:
    """(kind, name, rows): every folded team, ground and player name, and the deliveries that carry it.

    A delivery counts once for a name, even if several columns have it.
    """
    def counted(kind: str, columns: tuple[str, ...]) -> DataFrame:
        combinations = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        folded = F.array_distinct(F.array_compact(F.array(*[F.col(f"_{c}") for c in columns])))
        return (
            combinations.select("rows", *[fold_name(F.col(c)).alias(f"_{c}") for c in columns])
            .select("rows", F.explode(folded).alias("name"))
            .groupBy(F.lit(kind).alias("kind"), "name")
            .agg(F.sum("rows").alias("rows"))
        )

    kinds = {"team": TEAM_COLUMNS, "venue": ("venue",), "player": PLAYER_COLUMNS}
    return reduce(DataFrame.unionByName, [counted(k, c) for k, c in kinds.items()])


def likely_same_names(raw: DataFrame, one_in: int = 5) -> DataFrame:
    """Pairs of names so alike that one is probably a misspelling of the other.

    Their edit distance is at most one character in `one_in` of the longer name,
    after folding case and white space.

    A name with room for d edits is cut into d + 1 pieces.  Whatever the edits, one
    piece stands unchanged in the other name, near its own place: with at most
    as many edits before it as there are pieces before it, and after it alike.
    Names are joined on such pieces, so only pairs that share one are compared.
    """
    names = folded_names(raw).withColumn("length", F.length("name")).checkpoint()
    room = F.expr(f"length div {int(one_in)}").cast("int")
    # Pieces of the longer name of a pair; piece k starts at k * length / (room + 1).
    start = lambda k: F.floor(k * F.col("length") / (F.col("room") + 1)).cast("int")
    longer = names.withColumn("room", room).filter("room > 0")
    pieces = longer.select("kind", "length", "room", F.col("name").alias("long_name"), F.col("rows").alias("long_rows"), F.explode(F.sequence(F.lit(0), "room")).alias("k"))
    pieces = pieces.withColumn("piece", F.substring("long_name", start(F.col("k")) + 1, start(F.col("k") + 1) - start(F.col("k"))))
    # Substrings of the other name where a piece can stand, for each length that longer names have.
    lengths = longer.select("kind", "length", "room").distinct()
    other = names.select("kind", F.col("name").alias("short_name"), F.col("rows").alias("short_rows"), F.col("length").alias("own"))
    spots = other.join(lengths, "kind").filter((F.col("length") >= F.col("own")) & (F.col("length") - F.col("own") <= F.col("room")))
    spots = spots.withColumn("k", F.explode(F.sequence(F.lit(0), "room"))).withColumn("size", start(F.col("k") + 1) - start(F.col("k")))
    shift, after = F.col("own") - F.col("length"), F.col("room") - F.col("k")
    first = F.greatest(F.lit(0), start(F.col("k")) - F.col("k"), start(F.col("k")) + shift - after)
    last = F.least(F.col("own") - F.col("size"), start(F.col("k")) + F.col("k"), start(F.col("k")) + shift + after)
    spots = spots.withColumn("at", F.explode(F.when(first <= last, F.sequence(first, last))))
    spots = spots.withColumn("piece", F.substring("short_name", F.col("at") + 1, F.col("size"))).drop("at", "size", "own", "room")
    met = pieces.join(spots, ["kind", "length", "k", "piece"]).filter(
        (F.length("short_name") < F.col("length")) | (F.col("short_name") < F.col("long_name"))
    )
    near = met.withColumn("distance", F.levenshtein("short_name", "long_name")).filter("distance <= room")
    swapped = F.col("short_name") > F.col("long_name")
    pick = lambda x, y: F.when(swapped, F.col(x)).otherwise(F.col(y))
    return near.select(
        "kind", pick("long_name", "short_name").alias("name_a"), pick("short_name", "long_name").alias("name_b"), "distance",
        pick("long_rows", "short_rows").alias("rows_a"), pick("short_rows", "long_rows").alias("rows_b"),
    ).distinct()


STANDARDIZE_NAMES_SQL = f"""
WITH s AS (
  SELECT 'team' AS kind, batting_team AS spelling FROM deliveries
  UNION ALL SELECT 'team', bowling_team FROM deliveries
  UNION ALL SELECT 'venue', venue FROM deliveries
), c AS (
  SELECT kind, spelling, count(*) AS n, {FOLD_SQL.format(x='spelling')} AS folded
  FROM s WHERE spelling IS NOT NULL GROUP BY kind, spelling
), g AS (
  SELECT kind, folded, first(spelling ORDER BY n DESC, spelling) AS standard, sum(n) AS n FROM c GROUP BY kind, folded
), city AS (
  SELECT split_part(folded, ',', 1) AS folded, first(standard ORDER BY n DESC, folded) AS full_name
  FROM g WHERE kind = 'venue' AND contains(folded, ',') GROUP BY 1
), m AS (
  SELECT c.kind, c.spelling,
         CASE WHEN c.kind = 'venue' AND NOT contains(folded, ',') THEN coalesce(full_name, standard) ELSE standard END AS standard
  FROM c JOIN g USING (kind, folded) LEFT JOIN city USING (folded)
)
SELECT d.* REPLACE (v.standard AS venue, a.standard AS batting_team, b.standard AS bowling_team)
FROM deliveries AS d
LEFT JOIN m AS v ON v.kind = 'venue' AND v.spelling = d.venue
LEFT JOIN m AS a ON a.kind = 'team' AND a.spelling = d.batting_team
LEFT JOIN m AS b ON b.kind = 'team' AND b.spelling = d.bowling_team
"""

"""Place names and location keys: splitting keys, dotted names, name variants.

A location key joins country, state and city with dots after turning spaces
into underscores. A dot inside a name makes the key ambiguous, so the three
columns stay the identity of a place and the key is only a label.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetide.functions import reports as R
from casetide.operators import normalize as N
from casetide.schemas import FACT_COLUMNS, PLACE

# Functions of this module run inside Python tasks; pickling them by value lets
# executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expand_location_keys(keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Each distinct key split at every dot into country, state, city and a part count."""
    parts = R.key_parts(F.col(key))
    return keys.select(key).distinct().select(
        key,
        R.part_or_empty(parts, 0).alias("country"),
        R.part_or_empty(parts, 1).alias("state"),
        R.part_or_empty(parts, 2).alias("city"),
        F.size(parts).cast("int").alias("parts"),
    )


def dotted_key_collisions(cells: DataFrame) -> DataFrame:
    """Stored keys that do not split into exactly three parts, with their cell count."""
    parts = F.size(R.key_parts(F.col("row_key"))).cast("int")
    return (
        cells.groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("cells"))
        .select("row_key", parts.alias("parts"), "cells")
        .where(F.col("parts") != 3)
    )


def key_locations(reports: DataFrame) -> DataFrame:
    """Distinct places of accepted reports, with their key and accepted line count."""
    return reports.groupBy(*PLACE).agg(
        F.first("location_key").alias("location_key"), F.count(F.lit(1)).alias("reports")
    )


@F.pandas_udf(T.StringType())
def fold_name(parts: pd.Series) -> pd.Series:
    """A name part trimmed of white space, in Unicode NFKC form and lower case."""
    return parts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s.strip()).lower())


def location_name_variants(places: DataFrame) -> DataFrame:
    """Places whose names differ only in case, surrounding spaces or Unicode form.

    Only the distinct places pass through the folding UDF, so its cost follows
    the number of places, not the number of report lines.
    """
    folded = F.concat_ws(".", fold_name("country"), fold_name("state"), fold_name("city"))
    return (
        places.select(folded.alias("folded"), "location_key", "reports")
        .groupBy("folded")
        .agg(
            F.count(F.lit(1)).cast("int").alias("variants"),
            F.array_sort(F.collect_list("location_key")).alias("names"),
            F.sum("reports").alias("reports"),
        )
        .where(F.col("variants") >= 2)
    )


def similar_place_names(places: DataFrame) -> DataFrame:
    """Pairs of state names in one country exactly one edit apart (code points).

    Exact without comparing all pairs: two different names are one edit apart
    iff deleting one character from each at the same position gives the same
    text (a replacement), or deleting one character from the longer gives the
    shorter (an insertion). Each name emits one key per position; the equi-join
    on those keys finds exactly the candidate pairs, which a final Levenshtein
    check confirms. Output grows with the answer, not with the square of names.
    """
    names = (
        places.where(F.col("state") != "")
        .select("country", "state")
        .distinct()
        .withColumn("_len", F.char_length("state"))
    )
    deletions = names.select(
        "country", "state",
        F.posexplode(F.sequence(F.lit(0), F.col("_len") - 1)).alias("pos", "_i"),
    ).select(
        "country", "state", "pos",
        F.concat(F.expr("substring(state, 1, _i)"), F.expr("substring(state, _i + 2)")).alias("shorter"),
    )
    a = deletions.alias("a")
    b = deletions.alias("b")
    replaced = a.join(
        b,
        (F.col("a.country") == F.col("b.country"))
        & (F.col("a.pos") == F.col("b.pos"))
        & (F.col("a.shorter") == F.col("b.shorter"))
        & (F.col("a.state") < F.col("b.state")),
    ).select(F.col("a.country").alias("country"), F.col("a.state").alias("x"), F.col("b.state").alias("y"))
    whole = names.select("country", F.col("state").alias("whole"))
    inserted = deletions.join(
        whole, (deletions.country == whole.country) & (deletions.shorter == whole.whole)
    ).select(deletions.country.alias("country"), deletions.state.alias("x"), F.col("whole").alias("y"))
    pairs = replaced.unionByName(inserted).distinct()
    return pairs.select(
        "country",
        F.least("x", "y").alias("state_a"),
        F.greatest("x", "y").alias("state_b"),
    ).where(F.levenshtein("state_a", "state_b") == 1).distinct()


def map_place_aliases(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Gives listed name variants their canonical place and rebuilds the location key.

    Names are compared exactly and mapped once, also where the canonical place is
    itself listed as a variant. Other rows keep their names.
    """
    variant = [f"variant_{c}" for c in PLACE]
    listed = aliases.groupBy(*variant).agg(F.min(F.struct(*PLACE)).alias("_canonical"))
    mapped = facts.join(listed.withColumnsRenamed(dict(zip(variant, PLACE, strict=True))), PLACE, "left")
    names = {c: F.coalesce(F.col("_canonical")[c], F.col(c)) for c in PLACE}
    others = [c for c in facts.columns if c not in FACT_COLUMNS]
    return mapped.withColumns(names).withColumn("location_key", R.location_key(*PLACE)).select(*FACT_COLUMNS, *others)


def places_by_key(reports: DataFrame) -> DataFrame:
    """The place of each location key that stands for just one."""
    place = F.struct(*PLACE)
    keys = reports.groupBy("location_key").agg(F.min(place).alias("place"), F.max(place).alias("_last"))
    return keys.where(F.col("place") == F.col("_last")).drop("_last")


def places_by_day(reports: DataFrame, size_bits: int = 14) -> DataFrame:
    """A summary of the places that report on each day: a sketch of at most about 2^size_bits hashes."""
    place = F.concat_ws("\x1f", *[F.coalesce(c, F.lit("")) for c in PLACE])
    return reports.groupBy("report_date").agg(F.theta_sketch_agg(place, size_bits).alias("places"))


def shared_places(summaries: DataFrame, period: Column, size_bits: int = 14) -> DataFrame:
    """For every two periods, how many places report in either and how many in both, from ``places_by_day`` alone.

    ``period`` names the period of a ``report_date``. Periods are bounded by the calendar, so all of them fit
    one row. With 14 bits, both estimates are within about 2 % of the places that report in either period.
    """
    periods = summaries.groupBy(period.alias("period")).agg(F.theta_union_agg("places", size_bits).alias("places"))
    every = periods.agg(F.sort_array(F.collect_list(F.struct("period", "places"))).alias("every"))
    pairs = (every.select("every", F.posexplode("every").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(every, at + 2, size(every))")).alias("b")))
    return pairs.select(F.col("a.period").alias("period_a"), F.col("b.period").alias("period_b"),
                        F.theta_sketch_estimate(F.theta_union("a.places", "b.places", size_bits)).alias("either_est"),
                        F.theta_sketch_estimate(F.theta_intersection("a.places", "b.places")).alias("shared_est"))


# Where a line's coordinates and place code are, by layout; the shortest layout has neither.
GEO_FIELDS = {8: {"lat": 6, "lon": 7}, 12: {"lat": 5, "lon": 6, "place_code": 0}}


def _degrees(text: str, most: int) -> Column:
    value = F.when(F.col(text).rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"), F.col(text).try_cast("double"))
    return F.when(F.abs(value) <= most, value)


def place_directory(lines: DataFrame) -> DataFrame:
    """Every place of the accepted report lines, with its last known coordinates and place code.

    Latitude and longitude come from one line, the last to arrive on which both
    are numbers in range. The code is the last one that is not blank, as it was
    written. What no line gives is NULL. Each task sends one row for each place.
    """
    reports = N.accepted(N.parse_reports(lines), "seq", "path", "layout", "line")
    marked = reports.withColumn("_quoted", R.quote_among_fields("line"))
    # Lines of the shortest layout have none of the fields, and are not split again.
    fields = F.when(F.col("layout").isin(*GEO_FIELDS), R.leading_fields("line", "_quoted"))
    split = marked.select(*PLACE, "seq", "path", "layout", "_quoted", fields.alias("_fields"))
    plain = split.withColumn("_fields", R.unquote_fields("_fields", "_quoted"))

    def picked(name: str) -> Column:
        at = [F.when(F.col("layout") == layout, F.get("_fields", F.lit(fields[name]))) for layout, fields in GEO_FIELDS.items() if name in fields]
        return F.coalesce(*at).alias(name)

    text = plain.select(*PLACE, "seq", "path", *[picked(c) for c in ("lat", "lon", "place_code")])
    read = text.select(*PLACE, "seq", "path", _degrees("lat", 90).alias("lat"), _degrees("lon", 180).alias("lon"), "place_code")
    located = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("seq", "path", "lat", "lon"))
    coded = F.when(~F.col("place_code").rlike(r"^\s*\z"), F.struct("seq", "path", "place_code"))
    # Spark sorts the rows for a maximum of structs; hashes tell nearly all places apart at one comparison.
    best = read.groupBy(F.xxhash64(*PLACE), *PLACE).agg(F.max(located).alias("at"), F.max(coded).alias("code"))
    return best.select(R.location_key(*PLACE).alias("location_key"), *PLACE, "at.lat", "at.lon", "code.place_code")

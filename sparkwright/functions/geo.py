"""Great-circle distance and nearest-centre lookup as built-in column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.joins import DEFAULT_BROADCAST_ROWS
from sparkwright.session import cut_lineage

EARTH_RADIUS_KM = 6371.0

# Largest centre table compiled into one generated expression.
UNROLL_CENTRES = 256

# Widths of the grid cells that index a larger one, from coarse to fine; each divides the one before.
INDEX_DEGREES = (30, 6, 2)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """2·R·asin(√(sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2))) on degrees; the root is clamped to 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def comma_decimal(col: Column) -> Column:
    """Double from text with a decimal comma ('-33,8650')."""
    return F.regexp_replace(F.trim(col), ",", ".").try_cast("double")


def city_centres(cities: DataFrame) -> DataFrame:
    """City table with numeric coordinates: id, city, lat, lon, timezone."""
    return cities.select(F.col("id").cast("int").alias("id"), "city", comma_decimal(F.col("lat")).alias("lat"),
                         comma_decimal(F.col("lng")).alias("lon"), "timezone")


def _chord(phi: Column, lmb: Column, c_phi: Column, c_lmb: Column, c_cos: Column) -> Column:
    """The haversine term sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), which orders points as their distance does."""
    s1, s2 = F.sin((c_phi - phi) / 2), F.sin((c_lmb - lmb) / 2)
    return s1 * s1 + F.cos(phi) * c_cos * s2 * s2


def _cell(lat: Column, lon: Column, degrees: float) -> Column:
    """Number of the latitude-longitude cell of ``degrees`` width that holds a point."""
    row = F.least(F.floor((lat + 90) / degrees), F.lit(round(180 / degrees) - 1))
    column = F.least(F.floor(F.pmod(lon + 180, F.lit(360.0)) / degrees), F.lit(round(360 / degrees) - 1))
    # F.least skips nulls, so a missing coordinate is told apart here.
    return F.when(lat.isNotNull() & lon.isNotNull(), (row * round(360 / degrees) + column).cast("int"))


def nearest_candidates(places: DataFrame, levels: tuple[int, ...] = INDEX_DEGREES) -> DataFrame:
    """(cell, candidates): for every cell of the finest level the centres that are nearest to some point in it.

    Seen from the middle of a cell, the nearest centre of any of its points is at most one cell
    diameter farther away than the nearest centre of the middle. Each level searches only the
    candidates of the cell above, so no cell meets all centres but the first few.
    """
    found, coarse = None, None
    for degrees in levels:
        columns, count = 360 // degrees, 180 // degrees * (360 // degrees)
        middle = [((F.floor(F.col("cell") / columns) + 0.5) * degrees - 90).alias("mid_lat"),
                  ((F.col("cell") % columns + 0.5) * degrees - 180).alias("mid_lon")]
        if found is None:
            pairs = places.select(F.struct(*places.columns).alias("place"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("cell"))
            pairs = pairs.select("*", *middle)
        else:
            cells = places.sparkSession.range(count).select(F.col("id").cast("int").alias("cell")).select("*", *middle)
            above = found.withColumnRenamed("cell", "above")
            pairs = cells.withColumn("above", _cell(F.col("mid_lat"), F.col("mid_lon"), coarse)).join(above, "above").drop("above")
        away = haversine_km(F.col("mid_lat"), F.col("mid_lon"), F.degrees("place.phi"), F.degrees("place.lmb"))
        # No point of a cell is farther from its middle than half its height and half its width at the equator.
        diameter = 2 * EARTH_RADIUS_KM * math.radians(degrees)
        pairs = pairs.withColumn("away", away)
        nearest = pairs.groupBy("cell").agg((F.min("away") + diameter).alias("reach"))
        found, coarse = cut_lineage(pairs.join(nearest, "cell").where("away <= reach").select("cell", "place")), degrees
    return found.groupBy("cell").agg(F.collect_list("place").alias("candidates"))


def with_nearest(events: DataFrame, centres: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``zone_id``, ``city``, ``timezone`` and ``distance_km`` of each row's nearest centre.

    Up to ``UNROLL_CENTRES`` centres are compiled into plain generated arithmetic. More are
    indexed by grid cell, and a row meets only the candidates of its own cell; the index is
    broadcast while it is small. Both ways compare the same term, equal ones go to the smaller
    id, and only the winner pays for asin and sqrt.
    """
    places = centres.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "id", "city", "timezone", F.radians("lat").alias("phi"), F.radians("lon").alias("lmb"), F.cos(F.radians("lat")).alias("cos"))
    phi, lmb = F.radians(lat), F.radians(lon)
    few = places.orderBy("id").limit(UNROLL_CENTRES + 1).collect()
    if not few:
        best = F.lit(None).cast("struct<term: double, id: int, city: string, timezone: string>")
        found = events.withColumn("_best", best)
    elif len(few) <= UNROLL_CENTRES:
        terms = [_chord(phi, lmb, *[F.lit(r[c]) for c in ("phi", "lmb", "cos")]).alias(f"_term{i}") for i, r in enumerate(few)]
        least = F.least(*[F.col(f"_term{i}") for i in range(len(few))]) if len(few) > 1 else F.col("_term0")
        pick = F.coalesce(*[F.when(F.col(f"_term{i}") == F.col("_least"), F.lit(i)) for i in range(len(few))])
        named = [F.element_at(F.lit([r[c] for r in few]), F.col("_pick") + 1).alias(c) for c in ("id", "city", "timezone")]
        staged = events.select("*", *terms).withColumn("_least", least).withColumn("_pick", pick)
        found = staged.select(*events.columns, F.struct(F.col("_least").alias("term"), *named).alias("_best"))
    else:
        index = cut_lineage(nearest_candidates(places))
        held = index.agg(F.sum(F.size("candidates"))).first()[0]
        nearest = F.array_min(F.transform("candidates", lambda c: F.struct(
            _chord(phi, lmb, c["phi"], c["lmb"], c["cos"]).alias("term"), c["id"].alias("id"), c["city"].alias("city"),
            c["timezone"].alias("timezone"))))
        found = (events.withColumn("cell", _cell(F.col(lat), F.col(lon), INDEX_DEGREES[-1]))
                 .join(F.broadcast(index) if held <= DEFAULT_BROADCAST_ROWS else index, "cell", "left").withColumn("_best", nearest))
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(F.col("_best.term")), F.lit(1.0)))
    return found.select(*events.columns, F.col("_best.id").cast("int").alias("zone_id"), F.col("_best.city").alias("city"),
                        F.col("_best.timezone").alias("timezone"), distance.alias("distance_km"))

"""Exact nearest-station matching without a cross join.

Sites, the distinct station coordinates, are packed into tiles of about equal numbers: slabs of
latitude, each cut by longitude. A dense region has many small tiles, an empty one few large ones.
The tiles' borders are few enough to be known in every task. From them a point learns how far its
nearest site is at most, and which tiles can hold it; it is joined (equi-join on the tile) with
those alone. So a point meets a bounded number of sites, wherever they crowd. A tile is one row with
all of its sites, and each pair of point and tile keeps its nearest site only: a task never has to
hold or sort all the sites that its points meet.

Points are deduplicated on their coordinates before matching (many readings share a location)
and the match is joined back on the coordinates, so repeated readings of a busy location cost one
match. The choice is a minimum of structs of (distance, tie-break keys, carried columns), first within
a tile, then over a point's tiles.

Two metrics are supported: ``planar``, ``sqrt(Δlat² + Δlon²)`` in degrees without a wrap at ±180,
and ``latitude``, ``|Δlat|``, longitude ignored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.columns import is_finite

# Sites in a tile, and the most slabs and tiles a slab: above 128 x 128 x 128 sites, tiles grow.
TILE_SITES = 128
MOST_CUTS = 128


class Tiles:
    """Borders of all tiles: a row per slab of (south, north, west, east, cuts), cuts being sorted longitudes."""

    def __init__(self, slabs: list[tuple]):
        number, box, self.first = [], [], []
        for slab, (south, north, west, east, cuts) in enumerate(slabs):
            self.first.append(len(box))
            inner = [c for c in cuts if c < east]  # a site lies on each cut, the last tile has some beyond it
            for column, (left, right) in enumerate(zip([west, *inner], [*inner, east])):
                number.append(slab * MOST_CUTS + column)
                box.append((south, north, left, right))
        self.number, self.box = np.array(number), np.array(box, np.float64)
        self.end = np.array([*self.first[1:], len(box)])
        self.south, self.north = (np.array([s[i] for s in slabs], np.float64) for i in (0, 1))

    def _reach(self, slab: int, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest distance of each point to what a slab's tiles can hold."""
        south, north, west, east = self.box[self.first[slab] : self.end[slab]].T
        lat, lon = lat[:, None], lon[:, None]
        up, across = np.maximum(0, np.maximum(south - lat, lat - north)), np.maximum(0, np.maximum(west - lon, lon - east))
        far_up, far_across = np.maximum(lat - south, north - lat), np.maximum(lon - west, east - lon)
        return np.sqrt(up * up + across * across), np.sqrt(far_up * far_up + far_across * far_across)

    def candidates(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, tile number) of every tile that can hold a point's nearest site."""
        gap = np.maximum(0, np.maximum(self.south - lat[:, None], lat[:, None] - self.north))
        nearest, within = gap.argmin(axis=1), np.full(len(lat), np.inf)
        for slab in np.unique(nearest):
            own = np.flatnonzero(nearest == slab)
            within[own] = self._reach(slab, lat[own], lon[own])[1].min(axis=1)
        found = []
        for slab in np.flatnonzero((gap <= within[:, None]).any(axis=0)):
            own = np.flatnonzero(gap[:, slab] <= within)
            if len(own):
                least, most = self._reach(slab, lat[own], lon[own])
                within[own] = np.minimum(within[own], most.min(axis=1))
                point, tile = np.nonzero(least <= within[own][:, None])
                found.append((own[point], self.first[slab] + tile, least[point, tile]))
        point, tile, least = (np.concatenate(x) for x in zip(*found))
        near = least <= within[point]
        return point[near], self.number[tile[near]]


def _cut(value: str, bounds: Column) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``."""
    return F.size(F.filter(bounds, lambda b: b < F.col(value)))


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def tile_sites(sites: DataFrame, planar: bool) -> tuple[DataFrame, Tiles | None]:
    """``sites`` (_s0, _s1) with the ``_tile`` of each, and the tiles (None without sites).

    Tiles hold about equal numbers. Only their borders come to the driver program.
    """
    def edges(c: str, parts: int) -> list[Column]:
        levels = ", ".join(f"{i}D / {parts}" for i in range(1, parts))  # one expression instead of one call a level
        return [F.min(c), F.max(c), F.expr(f"array_distinct(percentile_approx({c}, array({levels})))")]

    most = MOST_CUTS if planar else 8 * MOST_CUTS
    count, south, north, *levels = sites.agg(F.count(F.lit(1)), *edges("_s0", most)).first()
    if not count:
        return sites.withColumn("_tile", F.lit(0)), None
    tiles = math.ceil(count / TILE_SITES)
    slabs = min(most, math.ceil(math.sqrt(tiles)) if planar else tiles)
    at = np.linspace(0, len(levels[0]), slabs + 1)[1:-1].astype(int)
    cuts = [c for c in sorted({levels[0][i] for i in at}) if c < north]
    slab = _cut("_s0", _constant(cuts, "array<double>"))
    borders = list(zip([south, *cuts], [*cuts, north]))
    if not planar:
        return sites.withColumn("_tile", slab * MOST_CUTS), Tiles([(low, high, 0.0, 0.0, []) for low, high in borders])
    columns = min(MOST_CUTS, math.ceil(tiles / slabs))
    rows = sites.groupBy(slab.alias("slab")).agg(*edges("_s1", max(2, columns))).orderBy("slab").collect()
    across = [(west, east, sorted(inner) if columns > 1 else []) for _, west, east, inner in rows]
    inner = F.get(_constant([[c for c in inner if c < east] for _, east, inner in across], "array<array<double>>"), slab)
    return (sites.withColumn("_tile", slab * MOST_CUTS + _cut("_s1", inner)),
            Tiles([(*border, *own) for border, own in zip(borders, across)]))


def nearest_match(
    points: DataFrame,
    stations: DataFrame,
    *,
    point_lat: str,
    point_lon: str | None,
    station_lat: str,
    station_lon: str | None,
    tie_keys: list[str],
    carry: list[str],
    metric: str = "planar",
) -> DataFrame:
    """For every distinct point coordinate, the nearest station.

    Returns one row per distinct ``(point_lat[, point_lon])`` having finite values
    and at least one station, with a struct column ``match`` holding ``distance``,
    the ``tie_keys`` and the ``carry`` columns of the chosen station. Equal distances
    are broken by ``tie_keys`` ascending. ``stations`` should be a stored or
    checkpointed table.
    """
    if metric not in ("planar", "latitude"):
        raise ValueError("metric must be 'planar' or 'latitude'")
    planar = metric == "planar"
    keys = [point_lat, point_lon] if planar else [point_lat]
    zero = F.lit(0.0)
    where = points.select(F.col(point_lat).alias("_p0"), (F.col(point_lon) if planar else zero).alias("_p1"))
    where = where.where(is_finite("_p0") & is_finite("_p1")).distinct()

    payload = list(dict.fromkeys(tie_keys + carry))
    sites = (stations.select(F.col(station_lat).alias("_s0"), (F.col(station_lon) if planar else zero).alias("_s1"),
                             F.struct(*payload).alias("_station"))
             .where(is_finite("_s0") & is_finite("_s1"))
             .groupBy("_s0", "_s1").agg(F.min("_station").alias("_station")).checkpoint())
    placed, tiles = tile_sites(sites, planar)
    shared = points.sparkSession.sparkContext.broadcast(tiles)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                lat, lon = (batch[c].slice(start, 1024).to_numpy() for c in ("_p0", "_p1"))
                point, tile = shared.value.candidates(lat, lon)
                yield pa.record_batch({"_p0": lat[point], "_p1": lon[point], "_tile": pa.array(tile, pa.int32())})

    asked = (where if tiles else where.limit(0)).mapInArrow(look_up, "_p0 double, _p1 double, _tile int")
    # In the order of the tie keys, so that the first of the nearest is the one to choose.
    filled = placed.groupBy("_tile").agg(F.sort_array(F.collect_list(F.struct("_station", "_s0", "_s1"))).alias("_sites"))

    def distance(site: Column) -> Column:
        north, east = F.col("_p0") - site["_s0"], F.col("_p1") - site["_s1"]
        return F.sqrt(north * north + east * east) if planar else F.abs(north)

    met = asked.join(filled, "_tile").select("_p0", "_p1", "_sites", F.transform("_sites", distance).alias("_far"))
    met = met.select("_p0", "_p1", "_sites", "_far", F.array_min("_far").alias("distance"))
    chosen = F.element_at("_sites", F.array_position("_far", F.col("distance")).cast("int"))["_station"]
    in_tile = met.select("_p0", "_p1", "distance", chosen.alias("_station")).select(
        "_p0", "_p1", F.struct("distance", *[F.col(f"_station.{k}").alias(k) for k in payload]).alias("_best"))
    best = in_tile.groupBy("_p0", "_p1").agg(F.min("_best").alias("match"))
    return best.select(*[F.col(f"_p{i}").alias(k) for i, k in enumerate(keys)], "match")


def require_any(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` when ``other`` has at least one row, else no rows.

    The test is a scalar subquery over ``other.limit(1)``: evaluated once, no join.
    """
    return df.where(other.limit(1).agg(F.count(F.lit(1))).scalar() > 0)

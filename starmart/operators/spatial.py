"""A distance join on a grid, in which crowds are shared out among tasks and added up by the cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    cbrt,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starmart.functions.geo import EARTH_RADIUS_METRES, to_cartesian, haversine_metres
from starmart.operators.joins import lookup_join
from starmart.session import get_shuffle_partitions
from starmart.workspace import materialize, materialize_measured

POINTS_PER_TILE = 256

_AXES = ("x", "y", "z")
_CUBE_KEY = ["tag", *[f"cube_{axis}" for axis in _AXES]]
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]

# Covers rounding in the coordinates.
_MARGIN_METRES = 0.01


def find_pairs_within_radius(
    points: DataFrame,
    key: str,
    tags: str,
    metres: float,
    points_per_tile: int = POINTS_PER_TILE,
    sums: Sequence[str] = (),
) -> DataFrame:
    """For each point, those within ``metres`` that share one of its ``tags``, itself included.

    ``points`` has a unique ``key``, ``latitude``, ``longitude`` and the array ``tags``. The result has
    the ``key``, the struct ``other`` with the found point's key and ``sums``, and the distance ``metres``.
    If ``sums`` names columns, a cell of points that are all in range, and of which none can be the
    nearest, comes as one row with their totals and with a null key and distance.

    Space is cut into cubes twice as wide as the search radius, so a point looks into eight of them, and
    only at points with the same tag. A crowded cube is split into tiles of bounded size and into cells,
    so that single points are measured only on the rim of the circle and close by.

    The points are always shuffled, never broadcast: Spark takes exploded rows to be as small as the
    table they came from, though here each point becomes eight rows per tag.
    """
    # The chord is never longer than the arc.
    reach = metres + _MARGIN_METRES
    placed = (
        points.withColumns(to_cartesian("latitude", "longitude"))
        .filter(F.abs("x") <= EARTH_RADIUS_METRES)
        .withColumn("tag", explode(tags))
        .withColumn("lesser_tags", F.filter(tags, lambda tag: tag < col("tag")))
        .withColumns({f"cube_{axis}": floor(col(axis) / (2 * reach)) for axis in _AXES})
    )
    extent = F.greatest(
        *[F.max(axis) - F.min(axis) for axis in _AXES], lit(_MARGIN_METRES)
    )
    cubes = placed.groupBy(*_CUBE_KEY).agg(
        count("*").alias("crowd"), extent.alias("extent")
    )
    cubes, most = materialize_measured(cubes, "grid-cubes", F.max("crowd"))
    member = struct(key, *sums, "latitude", "longitude", *_AXES)
    point, other = col("point"), col("other")

    if (most or 0) <= points_per_tile:
        homes = placed.select(*_CUBE_KEY, "lesser_tags", member.alias("other"))
        met = _replicate_to_cubes(placed, key, reach).join(
            homes.hint("merge"), _CUBE_KEY
        )
    else:
        placed = materialize(
            _assign_cells(placed.join(cubes.hint("merge"), _CUBE_KEY), reach),
            "grid-cells",
        )
        met = _join_nearby_cells(placed, key, member, sums, reach, points_per_tile)
        least, greatest = _distances_to_box(point)
        surely_within = (
            2 * EARTH_RADIUS_METRES * sin(lit(metres / (2 * EARTH_RADIUS_METRES)))
            - _MARGIN_METRES
        )
        is_summed = (
            lit(bool(sums))
            & (greatest <= surely_within)
            & (least > point["nearest_within"])
        )
        opened = when(is_summed, col("totals")).otherwise(col("members"))
        met = met.filter(least <= reach).select(
            "point", "lesser_tags", explode(opened).alias("other")
        )

    is_total = other[key].isNull()
    chord = _length([point[axis] - other[axis] for axis in _AXES])
    met_under_lesser_tag = arrays_overlap(point["lesser_tags"], "lesser_tags")
    found = struct(*[other[name].alias(name) for name in (key, *sums)]).alias("other")
    return (
        met.filter(~met_under_lesser_tag & (is_total | (chord <= reach)))
        .select(
            point[key].alias(key),
            found,
            when(~is_total, haversine_metres(point, other)).alias("metres"),
        )
        .filter(isnull("metres") | (col("metres") <= metres))
    )


def _replicate_to_cubes(
    placed: DataFrame, key: str, reach: float, *more: str
) -> DataFrame:
    """Each point once for every cube that it reaches."""
    for axis in _AXES:
        reached = sequence(
            *[floor((col(axis) + shift) / (2 * reach)) for shift in (-reach, reach)]
        )
        placed = placed.withColumn(f"cube_{axis}", explode(reached))
    return placed.select(
        *_CUBE_KEY,
        struct(key, "latitude", "longitude", "lesser_tags", *_AXES, *more).alias(
            "point"
        ),
    )


def _assign_cells(placed: DataFrame, reach: float) -> DataFrame:
    """Add each point's cell, its number of ``mates``, and a distance within which its nearest point lies.

    With the cube root of a crowd as the cells per axis, a point meets about as many cells as single points.
    """
    side = col("extent") / ceil(cbrt("crowd"))
    placed = placed.withColumns(
        {f"cell_{axis}": floor(col(axis) / side) for axis in _AXES}
    )
    mates = placed.groupBy(*_CUBE_KEY, *_CELL_COLUMNS).agg(count("*").alias("mates"))
    nearest_within = when(col("mates") > 1, side * 3**0.5 + _MARGIN_METRES).otherwise(
        reach
    )
    return lookup_join(
        placed, mates.hint("merge"), [*_CUBE_KEY, *_CELL_COLUMNS]
    ).withColumn("nearest_within", nearest_within)


def _join_nearby_cells(
    placed: DataFrame,
    key: str,
    member: Column,
    sums: Sequence[str],
    reach: float,
    points_per_tile: int,
) -> DataFrame:
    """Each ``point`` with the cells of the cubes that it reaches: their ``members``, ``totals`` and box."""
    part = pmod(xxhash64(key), ceil(col("mates") / points_per_tile)).alias("part")
    fields = placed.select(member).schema[0].dataType
    totals = [
        (F.sum(field.name) if field.name in sums else lit(None)).cast(field.dataType)
        for field in fields
    ]
    cells = placed.groupBy(*_CUBE_KEY, *_CELL_COLUMNS, "lesser_tags", part).agg(
        collect_list(member).alias("members"),
        array(
            struct(*[total.alias(name) for total, name in zip(totals, fields.names)])
        ).alias("totals"),
        *[
            end(axis).alias(f"{end.__name__}_{axis}")
            for axis in _AXES
            for end in (F.min, F.max)
        ],
    )
    cells = materialize(cells, "grid-totals")
    tiles = cells.groupBy(*_CUBE_KEY).agg(
        ceil(count("*") / points_per_tile**0.5).alias("tiles")
    )
    split_cubes = materialize(tiles.filter(col("tiles") > 1), "tiles")

    def with_tiles(rows: DataFrame) -> DataFrame:
        # Of a left join only the right side can be broadcast.
        return rows.join(split_cubes, _CUBE_KEY, "left").fillna(1, "tiles")

    homes = with_tiles(cells).withColumn(
        "tile", pmod(xxhash64(*_CELL_COLUMNS, "lesser_tags", "part"), "tiles")
    )
    seekers = with_tiles(_replicate_to_cubes(placed, key, reach, "nearest_within"))
    seekers = seekers.select(
        *_CUBE_KEY, "point", explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    )
    # Tiles are small in bytes but large in work, so they must not be merged into few tasks.
    seekers = seekers.repartition(
        get_shuffle_partitions(placed.sparkSession), *_CUBE_KEY, "tile"
    )
    return seekers.join(homes.hint("merge"), [*_CUBE_KEY, "tile"])


def _distances_to_box(point: Column) -> tuple[Column, Column]:
    """The least and the greatest chord from a point to the box of a cell."""
    ends = [
        (col(f"min_{axis}") - point[axis], point[axis] - col(f"max_{axis}"))
        for axis in _AXES
    ]
    return _length([F.greatest(*both, lit(0.0)) for both in ends]), _length(
        [F.least(*both) for both in ends]
    )


def _length(parts: Sequence[Column]) -> Column:
    return sqrt(sum(part * part for part in parts))

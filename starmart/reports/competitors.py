"""Find the competitors within a given radius of each business.

Businesses with identical coordinates and categories are grouped into one site for the spatial join,
since a geocoder's default location can produce many of them. Businesses get row numbers in id order,
and each site is identified by the lowest row number among its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit, when

from starmart.functions.ratings import mean_stars
from starmart.functions.sums import zero_if_null
from starmart.operators.frames import union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import add_row_number
from starmart.operators.spatial import find_pairs_within_radius
from starmart.plans.businesses import get_valid_businesses
from starmart.sources.tables import read_table
from starmart.workspace import materialize

_SITE_KEY = ["latitude", "longitude", "categories"]

# A neighbour is encoded as one decimal: fixed-point distance in the high digits, row number in the low digits.
_DISTANCE_UNITS_PER_METRE = 2**44
_NEIGHBOUR_ENCODING_BASE = 10**12


def find_competitors_within_radius(
    businesses: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """For each valid business, summarize the others within ``radius_m`` metres that share a category with it."""
    numbered = add_row_number(
        get_valid_businesses(businesses, "latitude", "longitude", "stars"),
        ["business_id"],
        "number",
    )
    site_aggs = [count("*").alias("size"), F.sum("stars").alias("star_sum")]
    sites = materialize(
        numbered.groupBy(*_SITE_KEY).agg(F.min("number").alias("site"), *site_aggs),
        "sites",
    )
    # Force sort-merge joins: the site and id lookups have about one row per business and are far larger
    # in memory than on disk.
    members = lookup_join(numbered, sites.hint("merge"), _SITE_KEY).select(
        "business_id", "stars", "number", "site"
    )

    is_first_member = col("number") == col("site")
    nearest_in_site = when(is_first_member, col("second_of_site")).otherwise(
        _encode_neighbour("site", lit(0.0))
    )
    stats = lookup_join(
        members, _aggregate_site_competitors(sites, members, radius_m), "site", "left"
    )
    stats = stats.withColumn(
        "nearest",
        when(col("competitors") > 0, least(nearest_in_site, "nearest_elsewhere")),
    )
    decoded = stats.withColumn(
        "number", (col("nearest") % _NEIGHBOUR_ENCODING_BASE).cast("long")
    )
    id_lookup = numbered.select("number", col("business_id").alias("nearest_id"))
    return lookup_join(decoded, id_lookup.hint("merge"), "number", "left").select(
        "business_id",
        zero_if_null("competitors").alias("competitors"),
        mean_stars(col("star_sum") - col("stars"), "competitors").alias(
            "competitor_stars"
        ),
        "nearest_id",
        (
            call_function("div", "nearest", lit(_NEIGHBOUR_ENCODING_BASE))
            / _DISTANCE_UNITS_PER_METRE
        ).alias("nearest_metres"),
    )


def nearby_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each business's competitors within 500 metres: their count, mean rating and the nearest one."""
    return find_competitors_within_radius(read_table(spark, source_dir, "businesses"))


def _aggregate_site_competitors(
    sites: DataFrame, members: DataFrame, radius_m: float
) -> DataFrame:
    """Aggregate the competitor count, star sum and nearest-neighbour candidates per site.

    For any member of the site, the count excludes the member itself, but the sum includes its stars.
    """
    offsite_neighbour = when(
        col("other.site") != col("site"), _encode_neighbour("other.site", col("metres"))
    )
    site_pairs = find_pairs_within_radius(
        sites, "site", "categories", radius_m, sums=["size", "star_sum"]
    ).select(
        "site", "other.size", "other.star_sum", offsite_neighbour.alias("elsewhere")
    )
    other_members = members.filter(col("number") != col("site"))
    return (
        union_by_name(
            [
                site_pairs,
                other_members.select(
                    "site", _encode_neighbour("number", lit(0.0)).alias("next_door")
                ),
            ]
        )
        .groupBy("site")
        .agg(
            (F.sum("size") - 1).alias("competitors"),
            F.sum("star_sum").alias("star_sum"),
            F.min("next_door").alias("second_of_site"),
            F.min("elsewhere").alias("nearest_elsewhere"),
        )
    )


def _encode_neighbour(number_col: str, distance_m: Column) -> Column:
    """Encode a neighbour as a decimal that sorts by distance, then by business id.

    A struct would give the same ordering, but taking its ``min`` would force Spark to sort all pairs.
    """
    return (distance_m * _DISTANCE_UNITS_PER_METRE).cast("long").cast(
        "decimal(20,0)"
    ) * _NEIGHBOUR_ENCODING_BASE + col(number_col)

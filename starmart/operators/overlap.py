"""For each set, the other sets that overlap it most: exactly, and without pairing up popular items.

A set is an ``owner`` with its ``item`` rows. Owners are paired directly only through rare items,
those with at most ``max_owners_paired`` owners, so the pairs grow in step with the input. Most
owners who meet at an item share nothing else; a bit signature of each set rules those pairs out in the
join itself, before they are counted, shuffled or stored.

Owners who share nothing but popular items are found differently. Those with the same popular items
are twins: interchangeable but for the tie-break. Each class of twins is treated as one owner, which
makes most popular items rare, and only the first few members of a class are ever proposed. Items
that are still popular go through the same step again, with fewer items and so with fewer classes.
The work stays quadratic in the classes only if many popular items have unrelated owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starmart.functions.sums import zero_if_null
from starmart.operators.frames import union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import join_top_entries
from starmart.session import get_shuffle_partitions
from starmart.workspace import materialize, materialize_measured

MAX_OWNERS_PAIRED = 512
_OWNERS_PER_BLOCK = 64

# Each further step accepts this many times more classes per item, so that the steps come to an end.
_EXPANSION_FACTOR = 4

# A signature marks its set's items in so many 64-bit words.
_SIGNATURE_WORDS = 4
_SIGNATURE_COLUMNS = [f"bits{word}" for word in range(_SIGNATURE_WORDS)]


def find_overlap_candidates(
    members: DataFrame,
    min_shared: int,
    count: int,
    *,
    handicaps: DataFrame | None = None,
    excluded: DataFrame | None = None,
    max_owners_paired: int = MAX_OWNERS_PAIRED,
) -> DataFrame:
    """Rows ``(owner, other, shared)`` that include each owner's ``count`` best partners.

    ``members`` is a stored table of distinct ``(owner, item)``. Partners share at least
    ``min_shared`` items and are not an ``(owner, other)`` row of ``excluded``. The caller ranks them
    by any score that rises with ``shared`` and then prefers the lower handicap and the lesser id;
    ``handicaps`` has two columns, the owner and a number. ``shared`` is exact for the best ``count``
    and never too high for the rest.
    """
    pairs, popular = _find_rare_item_pairs(members, min_shared, max_owners_paired)
    found = [pairs]
    while popular is not None:
        twins, class_members = _group_identical_sets(popular, min_shared)
        if twins.isEmpty():
            break
        class_pairs, popular_in_classes = _find_rare_item_pairs(
            class_members, min_shared, max_owners_paired
        )
        found.append(_top_class_members(twins, class_pairs, count, handicaps, excluded))
        if popular_in_classes is None:
            break
        items = materialize(
            popular_in_classes.select("item").distinct(), "popular-items"
        )
        popular = materialize(popular.join(items, "item", "semi"), "popular-members")
        max_owners_paired *= _EXPANSION_FACTOR

    candidates = union_by_name(found)
    if len(found) > 1:
        candidates = candidates.groupBy("owner", "other").agg(
            F.max("shared").alias("shared")
        )
    return (
        candidates
        if excluded is None
        else candidates.join(excluded, ["owner", "other"], "anti")
    )


def _find_rare_item_pairs(
    members: DataFrame, min_shared: int, max_owners: int
) -> tuple[DataFrame, DataFrame | None]:
    """The whole overlap of owners who share a rare item, and the members of popular items, if any."""
    owner_counts = members.groupBy("item").count().filter(col("count") > 1)
    owner_counts, most_owners = materialize_measured(
        owner_counts, "item-owners", F.max("count")
    )
    is_rare = col("count") <= max_owners
    shareable = members.join(owner_counts, "item")
    signed = lookup_join(
        shareable.filter(is_rare),
        _build_signatures(shareable, min_shared, is_rare),
        "owner",
    )
    pairs = _count_candidate_overlaps(signed, min_shared)
    popular = None
    if most_owners and most_owners > max_owners:
        items = materialize(
            owner_counts.filter(~is_rare).select("item"), "popular-items"
        )
        popular = materialize(members.join(items, "item", "semi"), "popular-members")
        pairs = _add_frequent_item_overlap(pairs, popular, min_shared)
    both_ways = "stack(2, owner, other, other, owner) AS (owner, other)"
    return (
        pairs.filter(col("shared") >= min_shared).selectExpr(both_ways, "shared"),
        popular,
    )


def _build_signatures(
    members: DataFrame, min_shared: int, is_rare: Column
) -> DataFrame:
    """The signature of each owner with enough items.

    It has a bit per item, and counts the ``hidden`` items that found theirs taken and the ``popular`` ones.
    """
    place = pmod(F.hash("item"), lit(64 * _SIGNATURE_WORDS))
    bit = call_function("shiftleft", lit(1).cast("long"), place % 64)
    words = [
        bit_or(when(shiftright(place, 6) == word, bit).otherwise(0))
        for word in range(_SIGNATURE_WORDS)
    ]
    hidden = F.count("*") - sum(map(bit_count, words))
    counts = [
        hidden.alias("hidden"),
        count_if(~is_rare).alias("popular"),
        F.count("*").alias("items"),
    ]
    signed = members.groupBy("owner").agg(
        *counts, *[bits.alias(name) for name, bits in zip(_SIGNATURE_COLUMNS, words)]
    )
    return signed.filter(col("items") >= min_shared).drop("items")


def _overlap_upper_bound() -> Column:
    """An upper bound of a pair's overlap, from the owner's signature and the other's."""
    common = [col(name).bitwiseAND(col(f"other_{name}")) for name in _SIGNATURE_COLUMNS]
    return sum(map(bit_count, common)) + least("hidden", "other_hidden")


def _count_candidate_overlaps(members: DataFrame, min_shared: int) -> DataFrame:
    """The items ``shared`` by each two owners whose signatures allow ``min_shared`` in all.

    Members carry their item's ``count`` of owners and their owner's signature. An item's owners are split
    into blocks of bounded size, which are paired in different tasks. Each pair comes once, and its
    ``other`` has no more popular items than its ``owner``.
    """
    blocks = ceil(col("count") / _OWNERS_PER_BLOCK)
    place = ["item", "block"]
    signature = ["hidden", "popular", *_SIGNATURE_COLUMNS]
    # A nullable block would add a filter to this side alone, and the members would be computed once for each.
    in_one = members.select(
        "item", zero_if_null(pmod(xxhash64("owner"), blocks)), "owner", *signature
    )
    in_one = in_one.toDF(*place, "other", *[f"other_{name}" for name in signature])
    in_each = members.select(
        "item",
        explode(sequence(lit(0), blocks - 1)).alias("block"),
        "owner",
        *signature,
    )
    lead = col("popular") - col("other_popular")
    # Pairing yields far more than it reads, so its partitions must not be merged by input size.
    return (
        in_each.repartition(get_shuffle_partitions(members.sparkSession), *place)
        .join(in_one.hint("merge"), place)
        .filter((lead > 0) | ((lead == 0) & (col("owner") > col("other"))))
        .filter(_overlap_upper_bound() >= min_shared)
        .groupBy("owner", "other")
        .agg(F.count("*").alias("shared"))
    )


def _add_frequent_item_overlap(
    pairs: DataFrame, popular: DataFrame, min_shared: int
) -> DataFrame:
    """Add the popular items that a pair has in common to ``shared``, if it can reach ``min_shared``.

    The other's items, which are the fewer, are looked up among the owner's. The pairs are stored first,
    so that no task holds the counts of both steps.
    """
    others = popular.withColumnRenamed("owner", "other")
    sizes = materialize(others.groupBy("other").count(), "set-sizes")
    within_reach = pairs.join(sizes, "other", "left").filter(
        col("shared") + zero_if_null("count") >= min_shared
    )
    return (
        materialize(within_reach.drop("count"), "rare-overlaps")
        .join(others, "other", "left")
        .join(popular.withColumn("in_both", lit(True)), ["owner", "item"], "left")
        .groupBy("owner", "other")
        .agg((F.max("shared") + F.count("in_both")).alias("shared"))
    )


def _group_identical_sets(
    members: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Each owner's class, named by a 192-bit digest of its items, and the items of each class."""
    digest = [
        bit_xor(xxhash64(lit(part), "item")).alias(f"part{part}") for part in range(3)
    ]
    twins = members.groupBy("owner").agg(
        struct(*digest).alias("class"), F.count("*").alias("items")
    )
    twins = materialize(twins.filter(col("items") >= min_shared), "twins")
    delegates = twins.groupBy("class").agg(F.min("owner").alias("owner"))
    class_members = members.join(delegates, "owner").select(
        col("class").alias("owner"), "item"
    )
    return twins, materialize(class_members, "class-members")


def _top_class_members(
    twins: DataFrame,
    class_pairs: DataFrame,
    count: int,
    handicaps: DataFrame | None,
    excluded: DataFrame | None,
) -> DataFrame:
    """For each owner and size of overlap, the first members of the classes that overlap so much.

    An owner looks deep enough to still have ``count`` once itself and its exclusions are gone.
    """
    if handicaps is None:
        twins = twins.withColumn("handicap", lit(0))
    else:
        twins = twins.join(handicaps.toDF("owner", "handicap"), "owner")
    depth = lit(count + 1)
    if excluded is not None:
        twins = twins.join(excluded.groupBy("owner").count(), "owner", "left")
        depth += zero_if_null("count")
    twins = materialize(twins.withColumn("depth", depth), "twin-depths")

    classes = twins.groupBy("class").agg(
        F.max("depth").alias("depth"), F.max("items").alias("items")
    )
    classes = materialize(classes, "classes")
    overlaps = class_pairs.toDF("class", "other_class", "shared").union(
        classes.select("class", "class", "items")
    )
    preference = ["handicap", "other"]
    shortlists = join_top_entries(
        overlaps.join(classes.drop("items"), "class"),
        twins.select(
            col("class").alias("other_class"), col("owner").alias("other"), "handicap"
        ),
        ["other_class"],
        preference,
    )
    shortlists = materialize(
        shortlists.select("class", "shared", *preference), "shortlists"
    )
    overlap_sizes = materialize(
        shortlists.select("class", "shared").distinct(), "overlap-sizes"
    )
    requests = twins.select("owner", "class", "depth").join(overlap_sizes, "class")
    proposed = join_top_entries(requests, shortlists, ["class", "shared"], preference)
    return proposed.filter(col("owner") != col("other")).select(
        "owner", "other", "shared"
    )

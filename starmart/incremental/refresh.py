"""Atomic incremental refresh of a loaded warehouse, published as a single release.

The warehouse tracks the version of each business line and review change applied since the last
full load, so the refresh tolerates late, out-of-order and duplicate input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    unhex,
    xxhash64,
)

from starmart.functions.sums import sum_counts
from starmart.incremental.review_changes import CHANGE_VERSION_COLUMNS
from starmart.operators.dedup import deduplicate_by_max
from starmart.operators.frames import create_literal_df, union_by_name
from starmart.operators.joins import split_by_key_hashes
from starmart.operators.numbering import add_row_number
from starmart.plans.businesses import LISTING_COLUMNS, get_valid_businesses
from starmart.plans.dimensions import (
    deduplicate_tips_by_key,
    review_attributes,
    write_business_tables,
)
from starmart.plans.load import (
    LOAD_RECORD,
    TABLE_KEYS,
    build_tables,
    register_views,
    write_facts,
)
from starmart.session import run_concurrently
from starmart.sinks.warehouse import Release, Warehouse
from starmart.sources.business_lines import (
    LINE_VERSION_COLUMNS,
    is_valid_line,
    parse_business_lines,
    get_invalid_lines,
)
from starmart.sources.tables import read_sources, read_tables
from starmart.sources.tip_files import (
    parse_valid_tips,
    get_malformed_records,
    split_records,
)
from starmart.workspace import materialize

SURROGATE_KEYS = (
    "category_id",
    "hours_id",
    "location_id",
    "rating_id",
    "checkin_id",
    "id_rating",
    "id_category",
    "id_fact_business",
)

# Change log of the rows removed from or added to (``is_new``) the review dimension since the last full load.
REVIEW_EDITS = "review_edits"


def apply_incremental_updates(
    warehouse: Warehouse, lines: DataFrame, tip_files: DataFrame, changes: DataFrame
) -> list[str]:
    """Apply business lines, tip files and review changes to a loaded warehouse; return the written table names.

    Existing businesses keep their category, hours and location ids. Invalid lines and tip records
    are added to ``quarantined_business_lines`` and ``quarantined_tip_records``.
    """
    existing_tables = warehouse.read_all([*TABLE_KEYS, "clean_businesses"])
    with warehouse.release() as release:
        refresher = _DimensionRefresher(warehouse, release, existing_tables)
        steps = [
            partial(refresher.businesses, lines),
            partial(refresher.tips, tip_files),
            partial(refresher.reviews, changes),
        ]
        run_concurrently(warehouse.spark, steps)
        write_facts(release, existing_tables | release.tables)
    register_views(existing_tables | release.tables)
    return list(release.tables)


def compare_tables(
    baseline: Mapping[str, DataFrame],
    updated: Mapping[str, DataFrame],
    change_logs: Mapping[str, DataFrame] | None = None,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each table's before, after, added and removed row counts, ignoring surrogate keys.

    ``change_logs`` may supply all removed and added (``is_new``) rows of an updated table, in which case only
    those are compared. ``row_counts`` may supply baseline row counts to avoid recounting.
    Compared rows are read in full, but their simple-typed columns are replaced by a hash before the shuffle.
    """
    change_logs, row_counts = change_logs or {}, row_counts or {}

    def get_baseline_count(name: str) -> int:
        return row_counts[name] if name in row_counts else baseline[name].count()

    def compare_table(name: str) -> DataFrame:
        if name in updated:
            old_df, new_df = (
                tables[name].drop(*SURROGATE_KEYS) for tables in (baseline, updated)
            )
            if name in change_logs:
                combined = change_logs[name]
            else:
                combined = old_df.withColumn("is_new", lit(False)).unionByName(
                    new_df.withColumn("is_new", lit(True))
                )
            # Don't hash nested types or zoned timestamps: distinct values can cast to the same string.
            unhashed_cols = [
                column
                for column, dtype in old_df.dtypes
                if "<" in dtype or dtype == "timestamp"
            ]
            # A row's old and new versions are read by different tasks, so map-side aggregation would gain little.
            hashed = combined.withColumn(
                "digest", _row_hash(old_df.drop(*unhashed_cols))
            ).repartition("digest", *unhashed_cols)
            counts = hashed.groupBy("digest", *unhashed_cols).agg(
                count_if(~col("is_new")), count_if("is_new")
            )
        else:
            counts = create_literal_df(
                baseline[name].sparkSession,
                [(get_baseline_count(name),) * 2],
                "old bigint, new bigint",
            )
        counts = counts.toDF(*counts.columns[:-2], "old", "new")
        rows_before = (
            lit(get_baseline_count(name)).cast("long")
            if name in change_logs
            else sum_counts("old")
        )
        return counts.agg(
            lit(name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - sum_counts("old") + sum_counts("new")).alias("row_count"),
            sum_counts(greatest(col("new") - col("old"), lit(0))).alias("added_rows"),
            sum_counts(greatest(col("old") - col("new"), lit(0))).alias("removed_rows"),
        )

    return union_by_name(map(compare_table, baseline))


def warehouse_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all incremental updates atomically and return per-table change counts since the last full load.

    If the warehouse has never been loaded, run a full load from the source directory first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if load_releases := warehouse.releases(LOAD_RECORD):
        baseline = warehouse.read_all(TABLE_KEYS, as_of=load_releases[-1])
    else:
        with warehouse.release() as release:
            baseline = build_tables(release, read_sources(spark, source_dir))
    inputs = read_tables(
        spark, source_dir, "business_lines", "tip_files", "review_changes"
    )
    updated = warehouse.read_all(
        {*TABLE_KEYS, REVIEW_EDITS}.intersection(
            apply_incremental_updates(warehouse, *inputs)
        )
    )
    change_logs = (
        {"dim_review": updated.pop(REVIEW_EDITS)} if REVIEW_EDITS in updated else {}
    )
    load_record = warehouse.read(LOAD_RECORD).first()
    return compare_tables(
        baseline,
        updated,
        change_logs,
        {name: load_record[name] for name in TABLE_KEYS if name in load_record},
    )


def _row_hash(df: DataFrame) -> Column:
    """Return each row's SHA-256, truncated to 128 bits. Values are length-prefixed so the encoding is unambiguous."""

    def encode_column(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so these equal values hash the same.
        text = (col(name) + 0.0 if dtype in ("float", "double") else col(name)).cast(
            "string"
        )
        return concat_ws(":", octet_length(text), text)

    encoded_row = concat_ws(",", *[encode_column(*column) for column in df.dtypes])
    return unhex(substring(sha2(encoded_row, 256), 1, 32))


class _DimensionRefresher:
    """Applies incremental updates to the dimensions and writes them to a release."""

    def __init__(
        self,
        warehouse: Warehouse,
        release: Release,
        existing_tables: Mapping[str, DataFrame],
    ):
        self._warehouse = warehouse
        self._release = release
        self._stored = existing_tables
        self._loaded = max(warehouse.releases(LOAD_RECORD), default="")

    def businesses(self, lines: DataFrame) -> None:
        parsed = materialize(parse_business_lines(lines), "business-lines")
        self._quarantine("quarantined_business_lines", get_invalid_lines(parsed))
        valid_lines = parsed.filter(is_valid_line()).drop("line", "status")
        updates = self._unapplied(
            valid_lines, "business_id", LINE_VERSION_COLUMNS, "applied_lines"
        ).drop(*LINE_VERSION_COLUMNS)

        existing = self._stored["clean_businesses"].drop("first_rating_id")
        incoming = get_valid_businesses(updates, *LISTING_COLUMNS, "hours")
        keys = existing.select("business_id", "business_key")
        max_key = existing.agg(F.max("business_key")).first()[0] or 0
        inserts = add_row_number(
            incoming.join(keys, "business_id", "anti"), ["business_id"], "business_key"
        )
        inserts = inserts.withColumn("business_key", col("business_key") + max_key)
        merged = union_by_name(
            [
                existing.join(updates, "business_id", "anti"),
                incoming.join(keys, "business_id"),
                inserts,
            ]
        )
        merged = merged.withColumn("ratings", size("categories"))
        numbered = add_row_number(
            merged, ["business_key"], "first_rating_id", weight="ratings"
        )
        write_business_tables(self._release, numbered.drop("ratings"))

    def tips(self, files: DataFrame) -> None:
        records = materialize(split_records(files), "tip-records")
        self._quarantine("quarantined_tip_records", get_malformed_records(records))
        self._release.write(
            "dim_tip",
            deduplicate_tips_by_key(
                union_by_name([self._stored["dim_tip"], parse_valid_tips(records)])
            ),
        )

    def reviews(self, changes: DataFrame) -> None:
        changes = changes.select(
            "review_id", *review_attributes(), *CHANGE_VERSION_COLUMNS, "op"
        )
        latest = self._unapplied(
            changes, "review_id", CHANGE_VERSION_COLUMNS, "applied_changes"
        )
        existing = self._stored["dim_review"]
        upserts = latest.filter(col("op") != "D").select(*existing.columns)
        candidates, unchanged = split_by_key_hashes(
            existing, "review_id", latest.select(xxhash64("review_id").alias("hash"))
        )
        changed_keys = latest.select("review_id", lit(False).alias("is_new")).hint(
            "merge"
        )
        # A candidate with no matching change is neither removed nor added, so its is_new is null.
        flagged = union_by_name(
            [
                candidates.join(changed_keys, "review_id", "left"),
                upserts.withColumn("is_new", lit(True)),
            ]
        )
        flagged = materialize(flagged, "marked-reviews")
        retained = flagged.filter(isnull("is_new") | col("is_new")).drop("is_new")
        self._release.write("dim_review", union_by_name([unchanged, retained]))
        self._record_edits(flagged.filter(isnotnull("is_new")))

    def _record_edits(self, edits: DataFrame) -> None:
        """Update the ``REVIEW_EDITS`` change log, unless an earlier write to the dimension bypassed it."""
        if self._warehouse.releases("dim_review")[-1] not in (
            self._loaded,
            *self._warehouse.releases(REVIEW_EDITS),
        ):
            return
        is_new = col("is_new")
        for previous_edits in self._since_load(REVIEW_EDITS):
            # If a review changes again, keep its baseline and latest rows and drop intermediate versions.
            newly_removed = edits.filter(~is_new).join(
                previous_edits, "review_id", "anti"
            )
            retained_additions = previous_edits.filter(is_new).join(
                edits, "review_id", "anti"
            )
            edits = union_by_name(
                [
                    previous_edits.filter(~is_new),
                    newly_removed,
                    retained_additions,
                    edits.filter(is_new),
                ]
            )
        self._release.write(REVIEW_EDITS, edits)

    def _unapplied(
        self, df: DataFrame, key: str, version_cols: Sequence[str], ledger_table: str
    ) -> DataFrame:
        """Return the latest row per key if it is newer than the applied version, and record it in the ledger."""
        candidates = union_by_name(
            [df.withColumn("is_applied", lit(False)), *self._since_load(ledger_table)]
        )
        latest = materialize(
            deduplicate_by_max(candidates, [key], [*version_cols, "is_applied"]),
            ledger_table,
        )
        self._release.write(
            ledger_table,
            latest.select(key, *version_cols, lit(True).alias("is_applied")),
        )
        return latest.filter(~col("is_applied")).drop("is_applied")

    def _quarantine(self, name: str, records: DataFrame) -> None:
        self._release.write(
            name, union_by_name([records, *self._since_load(name)]).distinct()
        )

    def _since_load(self, name: str) -> list[DataFrame]:
        """Return the table in a list if it was written after the last full load, otherwise an empty list."""
        return (
            [self._warehouse.read(name)]
            if max(self._warehouse.releases(name), default="") > self._loaded
            else []
        )

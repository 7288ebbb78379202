"""Parallel reader for CSV files of any size whose quoted fields may span multiple lines.

Spark splits the files into blocks of lines, but a task cannot tell whether its block starts inside a
quoted field. The first pass therefore computes each block's ending quote state for both possible
starting states. Chaining these transitions resolves the actual starting state of every block, and a
second pass joins the lines into records. Only fragments of records that cross a block or Arrow batch
boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    when,
)

from starmart.workspace import materialize_measured

# RFC 4180 escapes a quote by doubling it. Possessive quantifiers avoid stack overflows on long fields.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-empty records as ``(file, is_header, record)``. Supports LF and CRLF line endings."""

    def split_by_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "block")
            ]
            for start, end in pairwise(
                [0, *np.flatnonzero(pc.or_(*changes)) + 1, len(batch)]
            ):
                yield (
                    batch["file"][start].as_py(),
                    batch["block"][start].as_py(),
                ), batch[start:end]

    def compute_quote_states(
        lines: pa.RecordBatch, starts_in_quotes: bool
    ) -> np.ndarray:
        """Return whether each line ends inside quotes.

        A line preserves, toggles or resets the state, so the result is the value at the last reset
        XOR the parity of the toggles since then.
        """
        from_outside, from_inside = (
            np.append(starts_in_quotes, lines[name]) for name in ("opens", "stays_open")
        )
        parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.arange(len(parity)) * (from_outside == from_inside)
        )
        return (from_outside[last_reset] ^ parity[last_reset] ^ parity)[1:]

    def compute_transitions(batches):
        end_states = {}
        for block, lines in split_by_block(batches):
            end_states[block] = [
                bool(compute_quote_states(lines, s)[-1])
                for s in end_states.get(block, (False, True))
            ]
        for (file, block), states in end_states.items():
            yield pa.record_batch(
                {"file": [file], "block": [block], "endings": [states]}
            )

    def join_lines(batches):
        states = {}
        for chunk_index, (block, lines) in enumerate(split_by_block(batches)):
            is_file_start = block[1] == 0 and block not in states
            starts_in_quotes = states.get(block, block in blocks_starting_in_quotes)
            in_quotes = compute_quote_states(lines, starts_in_quotes)
            states[block] = in_quotes[-1]
            offsets = np.concatenate(
                [[0], np.flatnonzero(~in_quotes[:-1]) + 1, [len(lines)]]
            )
            is_first = offsets[:-1] == 0
            yield pa.record_batch(
                {
                    "file": lines["file"][: len(is_first)],
                    "block": lines["block"][: len(is_first)],
                    "place": (chunk_index << 32) + offsets[:-1],
                    "is_header": is_first & is_file_start,
                    "continues": is_first & starts_in_quotes,
                    "is_unfinished": in_quotes[offsets[1:] - 1],
                    "record": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, lines["value"]), "\n"
                    ),
                }
            )

    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(concat(lit('"'), line)).alias("stays_open"),
        line,
    )
    transitions = lines_df.drop("value").mapInArrow(
        compute_transitions, "file string, block long, endings array<boolean>"
    )
    blocks_starting_in_quotes = _find_blocks_starting_in_quotes(transitions.collect())
    schema = "file string, block long, place long, is_header boolean, continues boolean, is_unfinished boolean"
    records = _reassemble_records(
        lines_df.mapInArrow(join_lines, f"{schema}, record string")
    )
    return records.withColumn("record", regexp_replace("record", r"\r\z", "")).filter(
        col("record") != ""
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text``, parsed from the start of a record, ends inside a quoted field.

    A quote opens a quoted field only when it is the field's first character.
    """
    return text.contains('"') & text.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null, or an empty string if quoted."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf'\A{_OPEN_QUOTE_PATTERN}"\z'), unquoted).when(
        field != "", field
    )


def _find_blocks_starting_in_quotes(
    transitions: Iterable[tuple[str, int, list[bool]]],
) -> set[tuple[str, int]]:
    blocks_starting_in_quotes, states = set(), {}
    for file, block, end_states in sorted(transitions):
        if states.setdefault(file, False):
            blocks_starting_in_quotes.add((file, block))
        states[file] = end_states[states[file]]
    return blocks_starting_in_quotes


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    is_partial = col("continues") | col("is_unfinished")
    fragments, partial_count = materialize_measured(
        fragments, "csv-records", count_if(is_partial)
    )
    complete = fragments.filter(~is_partial).select("file", "is_header", "record")
    if not partial_count:
        return complete
    record_id = count_if(~col("continues")).over(
        Window.partitionBy("file").orderBy("block", "place")
    )
    sorted_fragments = sort_array(collect_list(struct("block", "place", "record")))[
        "record"
    ]
    grouped = (
        fragments.filter(is_partial)
        .withColumn("begun", record_id)
        .groupBy("file", "begun")
    )
    return complete.union(
        grouped.agg(F.max("is_header"), array_join(sorted_fragments, "\n")).drop(
            "begun"
        )
    )

"""Detect record boundaries in multiline CSV files of any size.

Spark reads a multiline CSV file in a single task, because a split could begin inside a quoted
field. This module reads it once as plain lines, in parallel. Most lines are complete records and
need no shuffle; only the remaining lines are shuffled and reassembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join
from tallylake.operators.ordered import (
    lead,
    with_window_columns,
    forward_fill,
    running_sum,
)
from tallylake.operators.staging import checkpoint, stage

_LINE_KEY = ["source_file", "position"]

_STRICT_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"]*+)'
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'


def number_lines(text_df: DataFrame) -> DataFrame:
    """Return each `line` with its `source_file` and `position` (0 for the first non-empty line).

    Positions are derived from per-split line counts, which avoids sorting the lines.
    """
    lines = stage(
        text_df.select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("source_file")
    preceding_line_count = F.sum("lines").over(file_window.orderBy("split")) - F.col(
        "lines"
    )
    header_position = F.min(F.col("first_filled_id") + F.col("shift")).over(file_window)
    split_offsets = stage(
        lines.groupBy("source_file", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("id").alias("first_id"),
            F.min(F.when(~F.col("line").isin("", "\r"), F.col("id"))).alias(
                "first_filled_id"
            ),
        )
        .withColumn("shift", preceding_line_count - F.col("first_id"))
        .select(
            "source_file", "split", (F.col("shift") - header_position).alias("shift")
        )
    )
    return lookup_join(lines, split_offsets, ["source_file", "split"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("position"), "line"
    )


def assemble_records(lines: DataFrame, num_fields: int) -> tuple[DataFrame, DataFrame]:
    """Assemble the lines after the header into `record` strings.

    Returns the single-line records with exactly `num_fields` well-formed fields, and all others.
    A record takes the position of its first line. An unclosed quote ends at the end of its line.
    """
    lines = lines.filter(F.col("position") > 0)
    regular = lines.filter(_is_complete_record(num_fields))
    irregular = stage(lines.filter(~_is_complete_record(num_fields)))
    if irregular.filter(has_unclosed_quote(F.col("line"))).isEmpty():
        return _lines_to_records(regular), _lines_to_records(irregular)

    continuation_lines = stage(_find_continuation_lines(irregular))
    # A line inside a multiline field can look like a complete record.
    false_positives = stage(continuation_lines.join(irregular, _LINE_KEY, "left_anti"))
    if not false_positives.isEmpty():
        irregular = irregular.unionByName(
            lookup_join(regular, false_positives, _LINE_KEY, "left_semi")
        )
        regular = lookup_join(regular, false_positives, _LINE_KEY, "left_anti")
    sorted_lines = F.array_sort(F.collect_list(F.struct("position", "line")))
    reassembled = (
        irregular.join(continuation_lines, _LINE_KEY, "left")
        .groupBy("source_file", F.coalesce("start", "position").alias("position"))
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return _lines_to_records(regular), _lines_to_records(reassembled)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether `text`, parsed from the start of a record, ends inside a quoted field."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _find_continuation_lines(irregular: DataFrame) -> DataFrame:
    """Return the position of each continuation line, with the `start` position of its record.

    A line may toggle the quote state (inside or outside a quoted field) or reset it to a fixed
    value. The state after a line is derived from the last reset and the parity of later toggles.
    """
    opens_quote = has_unclosed_quote(F.col("line"))
    stays_open = has_unclosed_quote(F.concat(F.lit('"'), "line"))
    transitions = irregular.select(
        *_LINE_KEY, opens_quote.alias("opens"), stays_open.alias("stays_open")
    )
    transitions = transitions.filter(F.col("opens") | ~F.col("stays_open"))
    partition_by = ["source_file"]
    order_by = ["position"]

    is_toggle = F.col("opens") & ~F.col("stays_open")
    toggle_count = running_sum(is_toggle.cast("int"))
    transitions = checkpoint(
        with_window_columns(
            transitions,
            partition_by,
            order_by,
            flips=toggle_count,
            next_turn=lead("position"),
        )
    )
    is_odd = F.col("flips") % 2 == 1
    base_state = forward_fill(F.when(~is_toggle, F.col("opens") != is_odd))
    transitions = checkpoint(
        with_window_columns(transitions, partition_by, order_by, settled=base_state)
    )
    in_quotes = F.coalesce("settled", F.lit(False)) != is_odd
    # A record starts at the transition after the last one that ended outside quotes,
    # or at the file's first transition if there is none.
    record_start = forward_fill(F.when(~in_quotes, F.col("next_turn")))
    offset_from_first = running_sum(F.col("next_turn") - F.col("position"))
    transitions = with_window_columns(
        transitions,
        partition_by,
        order_by,
        start=record_start,
        since_first=offset_from_first,
    )
    start = F.coalesce("start", F.col("next_turn") - F.col("since_first")).alias(
        "start"
    )
    continuation_position = F.explode(
        F.sequence(F.col("position") + 1, "next_turn")
    ).alias("position")
    return transitions.filter(in_quotes).select(
        "source_file", start, continuation_position
    )


def _is_complete_record(num_fields: int) -> Column:
    """Check whether a line on its own has exactly `num_fields` complete fields."""
    record_pattern = rf"\A{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN}){{{num_fields - 1}}}\r?\z"
    line = F.col("line")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), line.rlike(record_pattern)).otherwise(
        comma_count == num_fields - 1
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.filter(~line.isin("", "\r")).select(
        *_LINE_KEY, without_cr.alias("record")
    )

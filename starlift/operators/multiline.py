"""Reassemble CSV records with multiline quoted fields, without reading files sequentially.

Whether a line ends inside quotes depends on all preceding lines. However, a line can only preserve,
toggle or set the quote state, and the same holds for any sequence of lines. Blocks of lines are
therefore summarized in parallel, and only the block summaries are scanned in order per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starlift.functions.delimited import Dialect
from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import stage

LINES_PER_BLOCK = 10_000

# Guards against an unterminated quote turning the rest of a file into a single record.
MAX_RECORD_BYTES = 256 * 1024 * 1024


def merge_multiline_records(
    lines: DataFrame, dialect: Dialect, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Concatenate each record's lines into one row, keeping its first line number."""
    text = F.col("line_text")
    block_keys = ["file_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    block_number = F.floor(F.col("line_no") / lines_per_block)
    transitions = lines.withColumns(
        {"block": block_number, "flips": dialect.ends_in_quotes(text)}
    )
    end_state_if_quoted = dialect.ends_in_quotes(F.concat(F.lit(dialect.quote), text))
    transitions = _accumulate_quote_state(
        transitions.withColumn("sets", F.col("flips") == end_state_if_quoted),
        block_window,
    )

    # Running count of completed records for both block start states: outside and inside quotes.
    end_conditions = {
        "outside": ~F.col("flips"),
        "inside": F.col("flips") != F.col("sets"),
    }
    counts = {
        state: F.count_if(condition).over(block_window)
        for state, condition in end_conditions.items()
    }
    transitions = stage(transitions.withColumns(counts))

    file_window = Window.partitionBy("file_name").orderBy("block")
    last_values = [
        F.max_by(name, "line_no").alias(name)
        for name in ("flips", "sets", *end_conditions)
    ]
    blocks = _accumulate_quote_state(
        transitions.groupBy(*block_keys).agg(*last_values), file_window
    )
    blocks = blocks.withColumn(
        "starts_inside", F.lag("flips", 1, False).over(file_window)
    )
    completed_count = F.when(F.col("starts_inside"), F.col("inside")).otherwise(
        F.col("outside")
    )
    record_offset = (F.sum(completed_count).over(file_window) - completed_count).alias(
        "earlier"
    )
    with_offsets = lookup(
        transitions,
        materialize_keyed(
            blocks.select(*block_keys, "starts_inside", record_offset), *block_keys
        ),
    )

    is_record_end = F.when(F.col("starts_inside"), end_conditions["inside"]).otherwise(
        end_conditions["outside"]
    )
    records = with_offsets.groupBy(
        "file_name", F.col("earlier") + completed_count - is_record_end.cast("int")
    )
    first_line = F.min("line_no").alias("line_no")
    sizes = records.agg(first_line, F.sum(F.octet_length(text) + 1).alias("size"))
    if oversized := sizes.where(F.col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"{oversized.file_name}: the record from line {oversized.line_no} has no end"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged = records.agg(
        first_line, F.array_join(sorted_lines, "\n").alias("line_text")
    )
    return merged.select("file_name", "line_no", "line_text")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each quote-state transition with the cumulative transition through that row.

    ``sets`` first resets the state to outside quotes; ``flips`` then toggles it.
    """
    flip = F.col("flips").cast("int")
    flip_counts = transitions.withColumn("_flips", F.sum(flip).over(window))
    flips_before_reset = F.max(F.when(F.col("sets"), F.col("_flips") - flip)).over(
        window
    )
    flips = (F.col("_flips") - F.coalesce(flips_before_reset, F.lit(0))) % 2 == 1
    return flip_counts.withColumns(
        {"flips": flips, "sets": flips_before_reset.isNotNull()}
    ).drop("_flips")

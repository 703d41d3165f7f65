"""Checks on the landed sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlift.operators.lookup import materialize_keyed, lookup
from starlift.session import checkpoint


def detect_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Map each file to its ``original_file``, the first file by name with identical lines.

    Loading a file resent under another name would double-count its sales. Files are compared by a
    128-bit fingerprint that is aggregated across tasks, so no file has to be collected in one task.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text")) for seed in (1, 2)
    )
    files_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"), F.struct(*hashes).alias("fingerprint")
    )
    files_df = checkpoint(files_df)
    originals_df = files_df.groupBy("fingerprint").agg(
        F.min("file_name").alias("original_file")
    )
    is_resent = F.col("file_name") != F.col("original_file")
    return lookup(files_df, materialize_keyed(originals_df, "fingerprint")).select(
        "file_name", "line_count", "original_file", is_resent.alias("is_resent")
    )

"""Build and parse Hive-style partition paths."""

from __future__ import annotations

import re
from urllib.parse import unquote

# The characters that Spark escapes in partition paths, and its placeholder for empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_partition_path(base_path: str, /, **values: str) -> str:
    """Return the path under ``base_path`` for the given partition column values."""
    segments = (
        f"{column}={_escape_partition_value(value) or _HIVE_DEFAULT_PARTITION}"
        for column, value in values.items()
    )
    return "/".join([base_path, *segments])


def parse_partition_value(folder_name: str, column: str) -> str:
    """Parse the partition value from a folder name: both ``x`` and ``<column>=x`` return ``x``."""
    if not folder_name.startswith(f"{column}="):
        return folder_name
    value = folder_name.removeprefix(f"{column}=")
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _escape_partition_value(value: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", value)

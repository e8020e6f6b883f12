"""Helpers for file paths and Hive-style `<key>=<value>` partition directories."""

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
)


def file_path() -> Column:
    """Return each row's source file path, URL-decoded to match a directory listing."""
    return _url_decode(col("_metadata.file_path"))


def partition_value(path: Column | str, key: str) -> Column:
    """Extract the innermost partition value for `key`, or an empty string if there is none."""
    return _url_decode(regexp_extract(path, _partition_pattern(key), 1))


def parse_partition_value(path: str, key: str) -> str:
    """Extract a partition value from a single path string, as `partition_value` does."""
    match = re.match(_partition_pattern(key), path)
    return unquote(match[1]) if match else ""


def as_literal(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _partition_pattern(key: str) -> str:
    return f".*/{key}=([^/]*)"


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

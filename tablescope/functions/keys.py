"""Deterministic keys: keyed train/test buckets, file ids and file-name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions the upload service admits, and its size limit in bytes (5 GiB).
ADMITTED_EXTENSIONS = ("csv", "json", "txt", "pdf")
MAX_UPLOAD_BYTES = 5368709120


def split_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the first 8 hex digits of md5('<seed>:<key>').

    Unlike ``randomSplit`` the bucket depends only on the key, so a split is the
    same whatever the partitioning, and repeated rows of one key stay together.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def extension(name: Column) -> Column:
    """Lower-cased text after the last '.' of a file name, '' when there is none."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def path_extension(path: Column) -> Column:
    return extension(file_name(path))


def iso_timestamp(ts: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS.ffffff, made from the timestamp's text: date_format would move zone-less
    times that a clock change skips."""
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise("")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))


def iso_micros(ts: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS[.ffffff]: the fraction only when the microseconds are not zero."""
    return F.regexp_replace(iso_timestamp(ts), r"\.000000$", "")


def upload_file_id(name: Column, modified: Column) -> Column:
    """First 12 hex digits of md5(file name followed by its modification time)."""
    return F.substring(F.md5(F.concat(name, iso_micros(modified))), 1, 12)


def admitted(ext: Column, size: Column) -> Column:
    """Whether the service accepts a file of this extension and size."""
    return ext.isin(*ADMITTED_EXTENSIONS) & (size <= F.lit(MAX_UPLOAD_BYTES))

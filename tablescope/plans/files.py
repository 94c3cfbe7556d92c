"""Jobs over the stored uploads table: reader choice, manifest, scans, validation and CSV profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import text_index
from tablescope.session import kept_path, work_path
from tablescope.sources import blobs as bl
from tablescope.sources import records
from tablescope.sources.loading import ContactTables, SampleTables
from tablescope.sources.tables import read_table


def _blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_blobs")


def read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader each stored file's extension picks."""
    return bl.read_dataset(_blobs(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived id, name, extension, size and admission of every stored file."""
    return bl.file_manifest(_blobs(spark, data_dir))


def stored_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of every stored CSV, JSON and Parquet file."""
    return records.column_types(_blobs(spark, data_dir))


def load_stored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored JSON and Parquet files into one samples table and a quarantine, and read both back."""
    tables = SampleTables(spark, kept_path(spark, "stored_samples"))
    tables.load(_blobs(spark, data_dir), read_table(spark, data_dir, "uploads"))
    return tables.read()


def load_bank_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored bank-marketing files into one contact table and a quarantine, and read both back."""
    tables = ContactTables(spark, kept_path(spark, "bank_contacts"))
    tables.load(_blobs(spark, data_dir), read_table(spark, data_dir, "uploads"))
    return tables.read().drop("file_id")


def profile_stored_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the text lines of every stored PDF."""
    return bl.profile_pdf_lines(_blobs(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored CSV file as (record, column, value) text fields."""
    return bl.scan_csv(_blobs(spark, data_dir))


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected delimiter and table shape of every stored csv or txt file."""
    return bl.scan_delimited(_blobs(spark, data_dir))


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every stored JSON file, unparsable ones marked corrupt."""
    return bl.scan_json(_blobs(spark, data_dir))


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every stored text file."""
    return bl.scan_text(_blobs(spark, data_dir))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every complete stored Parquet file."""
    return bl.scan_parquet(_blobs(spark, data_dir))


def scan_pdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered text lines of the first five pages of every stored PDF."""
    return bl.scan_pdf_lines(_blobs(spark, data_dir))


def scan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Parquet, PDF and JSON files their reader cannot read, with a short message."""
    return bl.scan_errors(_blobs(spark, data_dir))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every stored file parses by its extension, with row and column counts."""
    return bl.validate_files(_blobs(spark, data_dir))


def stored_file_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored file's bytes look like, and whether that fits its extension."""
    return bl.content_kinds(_blobs(spark, data_dir))


def profile_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of every stored CSV file."""
    return bl.profile_uploaded_csv(_blobs(spark, data_dir))


_NAME = "regexp_extract(path, '[^/]*$', 0)"
_EXT = f"CASE WHEN strpos({_NAME}, '.') > 0 THEN lower(regexp_extract({_NAME}, '\\.([^.]*)$', 1)) ELSE '' END"

READ_DATASET_SQL = f"""
SELECT path, {_EXT} AS extension,
       CASE {_EXT} WHEN 'csv' THEN 'csv' WHEN 'txt' THEN 'delimited' WHEN 'json' THEN 'json'
                   WHEN 'parquet' THEN 'parquet' WHEN 'pdf' THEN 'pdf' ELSE 'text' END AS reader
FROM file_blobs
"""

FILE_MANIFEST_SQL = f"""
SELECT path,
       substr(md5({_NAME} || CASE WHEN epoch_us(modification_time) % 1000000 = 0
                                  THEN strftime(modification_time, '%Y-%m-%dT%H:%M:%S')
                                  ELSE strftime(modification_time, '%Y-%m-%dT%H:%M:%S.%f') END), 1, 12) AS file_id,
       {_NAME} AS filename, {_EXT} AS extension, length AS size,
       {_EXT} IN ('csv', 'json', 'txt', 'pdf') AND length <= 5368709120 AS admitted, modification_time
FROM file_blobs
"""


def text_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the words of all stored text files in a table searchable by word."""
    return text_index.write_index(text_index.word_index(bl.whole_texts(_blobs(spark, data_dir))),
                                  work_path(spark, "text_word_index"))

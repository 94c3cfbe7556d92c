"""Jobs over stored uploads: a table of ``path, modification_time, length, content``.

This is the shape ``spark.read.format("binaryFile")`` gives for a folder of
files, so every job here works on a live listing as well as on a stored table.
Manifest, reader choice and line splitting are column expressions.  Parsing that
needs quote-aware CSV, whole-document JSON, Parquet footers or PDF streams runs
per file in ``mapInPandas``, and only files of the matching extension are ever
sent to Python; what follows the parse (counts, distinct values) is Spark again.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.keys import admitted, extension, file_name, upload_file_id
from tablescope.sources import fileparse

# Ship the per-file parsers with each task, so executors need only the standard
# library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(fileparse)

# Reader used for each extension; every other extension, and none, reads as text.
READERS = {"csv": "csv", "txt": "delimited", "json": "json", "parquet": "parquet", "pdf": "pdf"}


def read_stored_files(spark, folder: str, pattern: str | None = None) -> DataFrame:
    """Files under ``folder`` (recursively) as ``path, modification_time, length, content``.

    Spark's ``binaryFile`` source lists the files in parallel and reads a file's
    bytes only when ``content`` is used, so listing-only jobs (manifest, reader
    choice) never read file contents.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return (reader.load(folder).withColumnRenamed("modificationTime", "modification_time")
                  .select("path", "modification_time", "length", "content"))


def with_extension(blobs: DataFrame) -> DataFrame:
    return blobs.withColumn("extension", extension(file_name(F.col("path"))))


def read_dataset(blobs: DataFrame) -> DataFrame:
    """``path, extension, reader``: the reader picked by extension, case-insensitively."""
    ext = extension(file_name(F.col("path")))
    reader = F.coalesce(F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])[ext],
                        F.lit("text"))
    return blobs.select("path", ext.alias("extension"), reader.alias("reader"))


def file_manifest(blobs: DataFrame) -> DataFrame:
    """One row per stored file: derived id, name, extension, size and admission decision.

    Only the listing columns are read; the file contents are never scanned.
    """
    name = file_name(F.col("path"))
    ext = extension(name)
    return blobs.select("path", upload_file_id(name, F.col("modification_time")).alias("file_id"),
                        name.alias("filename"), ext.alias("extension"), F.col("length").alias("size"),
                        admitted(ext, F.col("length")).alias("admitted"), "modification_time")


def _of(blobs: DataFrame, *extensions: str) -> DataFrame:
    return with_extension(blobs).where(F.col("extension").isin(*extensions))


def whole_texts(blobs: DataFrame) -> DataFrame:
    """``path, text`` of every .txt file, as UTF-8 with invalid bytes as U+FFFD."""
    return _of(blobs, "txt").select("path", F.expr("make_valid_utf8(cast(content AS string))").alias("text"))


def scan_text(blobs: DataFrame) -> DataFrame:
    """One row per line of every .txt file: ``path, line_number`` (from 1), ``value``.

    UTF-8 with invalid bytes as U+FFFD; lines end at LF, CRLF or CR, and a final
    line break does not start another line.  Pure column expressions.
    """
    text = F.expr("make_valid_utf8(cast(content AS string))")
    parts = F.split(text, r"\r\n|\r|\n", -1)
    trailing = text.rlike(r"(\r\n|\r|\n)$")
    lines = (F.when(text == "", F.array().cast("array<string>"))
              .when(trailing, F.slice(parts, 1, F.size(parts) - 1))
              .otherwise(parts))
    return (_of(blobs, "txt").select("path", F.posexplode(lines).alias("pos", "value"))
                             .select("path", (F.col("pos") + 1).cast("bigint").alias("line_number"), "value"))


_ARROW_TYPES = {"string": "string", "bigint": "int64", "int": "int32", "double": "float64",
                "boolean": "bool_", "timestamp_ntz": "timestamp"}


def _arrow_schema(schema: str):
    import pyarrow as pa
    fields = []
    for part in schema.split(", "):
        name, kind = part.split()
        factory = getattr(pa, _ARROW_TYPES[kind])
        fields.append(pa.field(name, factory("us") if kind == "timestamp_ntz" else factory()))
    return pa.schema(fields)


def _map_files(blobs: DataFrame, row_fn, schema: str, columns: list[str], chunk: int = 50000) -> DataFrame:
    """Apply ``row_fn(*args)`` to each file and emit its rows in bounded Arrow batches.

    Arrow (not pandas) carries the rows back, so NaN and NULL stay distinct.
    """
    import pyarrow as pa
    out_schema = _arrow_schema(schema)

    def emit(buf):
        cols = list(zip(*buf))
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, out_schema)],
                                          schema=out_schema)

    def run(batches):
        for batch in batches:
            inputs = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            buf = []
            for args in zip(*inputs):
                for row in row_fn(*args):
                    buf.append(row)
                    if len(buf) >= chunk:
                        yield emit(buf)
                        buf = []
            if buf:
                yield emit(buf)

    return blobs.select(*columns).mapInArrow(run, schema)


def csv_fields(blobs: DataFrame) -> DataFrame:
    """``path, record_no, column_name, value`` of every CSV file; record 0 is the header."""
    return _map_files(_of(blobs, "csv"), fileparse.csv_long_rows,
                      "path string, record_no bigint, column_name string, value string", ["path", "content"])


def scan_csv(blobs: DataFrame) -> DataFrame:
    """One row per data record and header column of every CSV file, all values as text."""
    return csv_fields(blobs).where(F.col("record_no") > 0)


def scan_delimited(blobs: DataFrame) -> DataFrame:
    """Detected delimiter (';', ',' or tab), column count and data rows of every csv/txt file."""
    def rows(path, ext, content):
        yield (path, *fileparse.detect_delimiter(ext, content))
    return _map_files(_of(blobs, "csv", "txt"), rows, "path string, delimiter string, columns int, rows bigint",
                      ["path", "extension", "content"])


def scan_json(blobs: DataFrame) -> DataFrame:
    """Records of every JSON file, as one document or JSON Lines; unparsable lines are corrupt."""
    return _map_files(_of(blobs, "json"), fileparse.json_rows,
                      "path string, record_no bigint, corrupt boolean, timestamp string, value double, "
                      "feature1 double, feature2 double, transactions string", ["path", "content"])


PARQUET_FIELDS = ("timestamp", "value", "label", "feature1", "feature2")


def scan_parquet(blobs: DataFrame) -> DataFrame:
    """Rows of every complete Parquet file, numbered within the file; missing columns are NULL."""
    import pyarrow as pa

    def rows(path, content):
        table = fileparse.read_parquet_bytes(content)
        if table is None:
            return
        cols = {}
        for name in PARQUET_FIELDS:
            if name in table.column_names:
                target = pa.timestamp("us") if name == "timestamp" else pa.float64()
                try:
                    # The nearest value of the target type, where it cannot hold one exactly.
                    cols[name] = table.column(name).cast(target, safe=False).to_pylist()
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                    cols[name] = [None] * table.num_rows
            else:
                cols[name] = [None] * table.num_rows
        for i in range(table.num_rows):
            yield (path, i + 1, *[cols[n][i] for n in PARQUET_FIELDS])

    return _map_files(_of(blobs, "parquet"), rows,
                      "path string, row_number bigint, timestamp timestamp_ntz, value double, label double, "
                      "feature1 double, feature2 double", ["path", "content"])


def scan_pdf_lines(blobs: DataFrame, max_pages: int = 5, decoder=None) -> DataFrame:
    """Stripped non-blank text lines of the first ``max_pages`` pages of every PDF.

    Lines are numbered from 0 across pages; pages that cannot be decoded are
    skipped.  ``decoder(bytes, max_pages)`` yields page texts; by default pypdf
    when installed, else the built-in reader.
    """
    decoder = decoder or fileparse.default_page_decoder()

    def rows(path, content):
        return fileparse.pdf_lines(path, content, max_pages, decoder)
    return _map_files(_of(blobs, "pdf"), rows, "path string, line_number bigint, text string", ["path", "content"])


def profile_pdf_lines(blobs: DataFrame) -> DataFrame:
    """Per PDF: its text lines, distinct lines and words, the shortest, mean and longest line, and the most frequent one.

    PDFs without text, and those that cannot be read, have 0 lines and say so in ``readable``.
    """
    lines = scan_pdf_lines(blobs).groupBy("path", "text").agg(F.count("*").alias("n"))
    length, words = F.length("text"), F.size(F.split("text", r"\s+"))
    found = lines.groupBy("path").agg(
        F.sum("n").alias("rows"), F.count("*").alias("unique_values"), F.sum(words * F.col("n")).alias("words"), F.min(length).alias("min_length"),
        (F.sum(length * F.col("n")) / F.sum("n")).alias("mean_length"), F.max(length).alias("max_length"),
        F.max(F.struct("n", "text")).alias("top"))
    bad = scan_errors(blobs).select("path", F.lit(False).alias("readable")).distinct()
    return _of(blobs, "pdf").select("path").join(found, "path", "left").join(bad, "path", "left").select(
        "path", F.coalesce("readable", F.lit(True)).alias("readable"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "unique_values", "words")],
        "min_length", "mean_length", "max_length", F.col("top.text").alias("top_value"), F.col("top.n").alias("top_count"))


def scan_errors(blobs: DataFrame) -> DataFrame:
    """One row per Parquet, PDF or JSON file its reader cannot read: ``path, error, message``."""
    def rows(path, ext, content):
        message = fileparse.read_error(ext, content)
        if message is not None:
            yield (path, ext, message[:100])
    return _map_files(_of(blobs, "parquet", "pdf", "json"), rows, "path string, error string, message string",
                      ["path", "extension", "content"])


def validate_files(blobs: DataFrame) -> DataFrame:
    """Per stored file: format, whether it parses, and its row and column counts.

    Each file is checked on its own, so a bad file gives ``valid = false`` and the
    batch goes on.
    """
    def rows(path, ext, content):
        yield (path, ext, *fileparse.validate(ext, content))
    return _map_files(with_extension(blobs), rows, "path string, format string, valid boolean, rows bigint, "
                      "columns int", ["path", "extension", "content"])


NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def profile_uploaded_csv(blobs: DataFrame) -> DataFrame:
    """Per CSV file and header column: rows, NULL cells, distinct texts and numeric range.

    One parse of every file into (file, record, column, value), then one Spark
    aggregate over all files at once; the exact distinct count is Spark's
    two-stage distinct aggregation, so a large file is spread over many tasks.
    """
    fields = csv_fields(blobs)
    v = F.col("value")
    data = F.col("record_no") > 0
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    agg = fields.groupBy("path", "column_name").agg(
        F.count_if(data).alias("rows"),
        F.count_if(data & v.isNull()).alias("null_count"),
        F.count_distinct(F.when(data, v)).alias("unique_values"),
        F.count_if(data & v.isNotNull()).alias("filled"),
        F.count_if(data & v.isNotNull() & ~trimmed.rlike(NUMBER)).alias("non_numeric"),
        F.min(F.when(data, trimmed.try_cast("double"))).alias("lo"),
        F.max(F.when(data, trimmed.try_cast("double"))).alias("hi"))
    numeric = (F.col("filled") > 0) & (F.col("non_numeric") == 0)
    return agg.select("path", "column_name", F.col("rows").cast("bigint"), F.col("null_count").cast("bigint"),
                      F.col("unique_values").cast("bigint"), numeric.alias("numeric"),
                      F.when(numeric, F.col("lo")).alias("min_value"),
                      F.when(numeric, F.col("hi")).alias("max_value"))


# Content signatures: PDF header, Parquet magic (at both ends), ZIP local-file
# header (xlsx is a ZIP archive).
PDF_MAGIC = b"%PDF-"
PARQUET_MAGIC = b"PAR1"
ZIP_MAGIC = b"PK\x03\x04"
# The content kind each extension should have.
EXPECTED_KIND = {"pdf": "pdf", "parquet": "parquet", "xlsx": "zip", "json": "json", "csv": "text", "txt": "text"}


def content_kinds(blobs: DataFrame) -> DataFrame:
    """Per stored file: what its bytes look like, and whether that fits its extension.

    ``kind`` is empty, pdf, parquet, zip, json (text starting with '{' or '['),
    text (no NUL byte) or binary; ``matches`` is NULL for extensions with no
    expected kind.  Column expressions only: the check runs in generated code.
    """
    c = F.col("content")

    def head(n: int):
        return F.substring(c, 1, n)

    text = c.cast("string")
    first = F.substring(F.ltrim(F.regexp_replace(text, "^\ufeff", "")), 1, 1)
    kind = (F.when(F.col("length") == 0, "empty")
             .when(head(5) == F.lit(bytearray(PDF_MAGIC)), "pdf")
             .when((head(4) == F.lit(bytearray(PARQUET_MAGIC)))
                   & (F.substring(c, -4, 4) == F.lit(bytearray(PARQUET_MAGIC))), "parquet")
             .when(head(4) == F.lit(bytearray(ZIP_MAGIC)), "zip")
             .when(F.instr(text, "\u0000") > 0, "binary")
             .when(first.isin("{", "["), "json")
             .otherwise("text"))
    expected = F.create_map(*[x for k, v in EXPECTED_KIND.items() for x in (F.lit(k), F.lit(v))])
    ext = extension(file_name(F.col("path")))
    want = expected[ext]
    matches = (F.when(want.isNull(), F.lit(None).cast("boolean"))
                .when(F.col("kind") == "empty", F.lit(True))
                .when((want == "text") & (F.col("kind") == "json"), F.lit(True))
                .otherwise(F.col("kind") == want))
    return (blobs.select("path", ext.alias("extension"), kind.alias("kind"), F.col("length").alias("size"))
                 .withColumn("expected", want)
                 .withColumn("matches", matches))

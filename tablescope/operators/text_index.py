"""An index of the words of stored text files, to find uploads by their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = r"[\p{L}\p{M}\p{Nd}]+"  # letters, combining marks and decimal digits


def word_index(texts: DataFrame) -> DataFrame:
    """(path, word, occurrences, files, weight) for a table (path, text): how often a file holds a word, how many
    files do, and occurrences * ln(files with words / files with this word), 0 for a word that all files hold.

    Occurrences are summed per file and word in the tasks that read the texts; the number of files per
    word comes from these sums, so a word of every file is only a counter.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)), F.lower)
    held = (texts.select("path", F.explode(words).alias("word"))
            .groupBy("path", "word").agg(F.count("*").alias("occurrences")))
    files = held.groupBy("word").agg(F.count("*").alias("files"))
    total = held.agg(F.count_distinct("path").alias("total"))
    return (held.join(files, "word").crossJoin(F.broadcast(total))  # one row
            .select("path", "word", "occurrences", "files", (F.col("occurrences") * F.ln(F.col("total") / F.col("files"))).alias("weight")))


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Store an index in a new folder in order of words, and read it back: a search for a word then skips
    all files and row groups whose range of words does not hold it."""
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)

"""Feature preparation: padding, preview, keyed splits, feature vectors, scaling and baskets.

All of these are narrow projections and filters (no shuffle) except the split
table, which is one row per key, and scaling, which needs one aggregate for the
standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.frames import local_frame
from tablescope.functions.columns import col, missing, numeric_columns, string_columns, time_like_columns
from tablescope.functions.keys import split_bucket


def time_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Time-like columns (by name) of each table, with 1-based position; the first is marked."""
    rows = []
    for table, df in tables.items():
        names = time_like_columns(df.schema)
        positions = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
        for k, name in enumerate(names):
            rows.append((table, name, positions[name], k == 0))
    return local_frame(spark, rows, "table_name string, column_name string, position int, is_first boolean")


def filter_missing(df: DataFrame, column: str, nan_is_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` is NULL, or NaN when it is floating point and ``nan_is_missing``."""
    return df.where(missing(df, column, nan_is_missing))


def pad_columns(df: DataFrame) -> DataFrame:
    """Add stand-in constants so two-column analyses can run on any table.

    Fewer than two numeric columns adds ``synthetic_feature_1 = 1.0`` and
    ``synthetic_feature_2 = 2.0``; fewer than two string columns adds
    ``synthetic_cat_1 = 'A'`` and ``synthetic_cat_2 = 'B'``.  The constants carry
    no signal; analyses run on them say so.
    """
    extra: dict[str, Column] = {}
    if len(numeric_columns(df.schema)) < 2:
        extra["synthetic_feature_1"] = F.lit(1.0)
        extra["synthetic_feature_2"] = F.lit(2.0)
    if len(string_columns(df.schema)) < 2:
        extra["synthetic_cat_1"] = F.lit("A")
        extra["synthetic_cat_2"] = F.lit("B")
    return df.withColumns(extra) if extra else df


def preview(df: DataFrame, order_by: list[str], n: int = 10, as_text: bool = False) -> DataFrame:
    """The first ``n`` rows in a fixed order, with their 1-based rank.

    ``orderBy(...).limit(n)`` plans as a per-task top-n merged on one task, so the
    table is never sorted; the ranking window then sees only ``n`` rows.
    ``as_text`` casts every column to text, for display of types a viewer cannot show.
    """
    keys = [col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
    cols = [col(c).cast("string").alias(c) if as_text else col(c) for c in df.columns]
    return ranked.select("rank", *cols)


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded row-level split for tables without a key.

    Spark's ``randomSplit`` depends on the partitioning of its input; prefer
    ``with_split`` on a key when the table has one.
    """
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
    return train, test


def split_table(df: DataFrame, key: str, train_percent: int = 80, seed: int = 42) -> DataFrame:
    """One row per distinct key with its bucket and ``train``/``test`` label.

    The bucket is a hash of seed and key, so the split never depends on row order,
    partitioning or how often a key repeats.
    """
    bucket = split_bucket(col(key), seed)
    return (df.select(col(key).alias(key)).distinct()
              .select(F.col(key), bucket.alias("bucket"))
              .withColumn("split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")))


def with_split(df: DataFrame, key: str, train_percent: int = 80, seed: int = 42) -> DataFrame:
    """Add ``is_train`` to every row by the keyed bucket (no shuffle)."""
    return df.withColumn("is_train", split_bucket(col(key), seed) < train_percent)


def complete(df: DataFrame, columns: list[str]) -> Column:
    """All named columns non-NULL and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull() & ~F.isnan(col(c).cast("double"))
    return cond


def finite(columns: list[str]) -> Column:
    """All named columns hold a number: not NULL, NaN or infinite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.abs(col(c).cast("double")) < float("inf"), F.lit(False))
    return cond


def assemble_features(df: DataFrame, feature_cols: list[str], label_col: str = "label", keep: list[str] | None = None,
                      observation: Observation | str = "assemble_features") -> DataFrame:
    """``keep`` columns, ``features`` as array<double> and the label, for complete rows only.

    The scan that gives the rows also counts those it leaves out: pass an ``Observation`` and read its
    ``dropped_rows`` after the first action, or listen for the name.
    """
    whole = complete(df, [label_col, *feature_cols])
    rows = df.observe(observation, F.count_if(~whole).alias("dropped_rows")).where(whole)
    return rows.select(*[col(c) for c in (keep or [])],
                       F.array(*[col(c).cast("double") for c in feature_cols]).alias("features"),
                       col(label_col).cast("double").alias(label_col))


def feature_stddevs(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """One row of sample standard deviations ``s0, s1, ...`` of the features."""
    return df.agg(*[F.stddev_samp(col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(feature_cols)])


def scale_features(df: DataFrame, feature_cols: list[str], keep: list[str] | None = None,
                   out_col: str = "scaled_features") -> DataFrame:
    """Divide each feature by its sample standard deviation over ``df``; no centring.

    A zero deviation gives 0.0 for that feature.  The deviations are computed
    first (one aggregate, one row) and applied as constants, so later passes over
    the scaled rows, such as k-means iterations, do not recompute them.
    """
    row = feature_stddevs(df, feature_cols).collect()[0]
    scaled = []
    for i, c in enumerate(feature_cols):
        s = row[f"s{i}"]
        x = col(c).cast("double")
        scaled.append(F.lit(None).cast("double") if s is None else
                      F.lit(0.0) if s == 0 else x / F.lit(float(s)))
    return df.select(*[col(c) for c in (keep or [])], F.array(*scaled).alias(out_col))


def baskets_from_string(df: DataFrame, column: str = "transactions", keep: list[str] | None = None,
                        sep: str = ",") -> DataFrame:
    """Split text on ``sep`` (untrimmed), drop empty items and repeats (first kept).

    NULL text and baskets left empty give no row.
    """
    items = F.array_distinct(F.filter(F.split(col(column).cast("string"), _regex_literal(sep), -1),
                                      lambda x: x != F.lit("")))
    out = df.select(*[col(c) for c in (keep or [])], items.alias("items"))
    return out.where(F.col("items").isNotNull() & (F.size("items") > 0))


def baskets_from_columns(df: DataFrame, columns: list[str] | None = None, n: int = 2) -> DataFrame:
    """One basket per row from the given (default: first ``n`` string) columns.

    NULLs are dropped and an equal value appears once; rows whose basket is empty
    give no row.  Every row counts; there is no row cap.
    """
    cols = columns or string_columns(df.schema)[:n]
    if not cols:
        raise ValueError("table has no string column to build baskets from")
    items = F.array_distinct(F.array_compact(F.array(*[col(c).cast("string") for c in cols])))
    return df.select(items.alias("items")).where(F.size("items") > 0)


def _regex_literal(text: str) -> str:
    specials = set(".^$*+?{}[]\\|()")
    return "".join("\\" + ch if ch in specials else ch for ch in text)

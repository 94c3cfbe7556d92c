"""Secret scan with corpus-wide ownership: who else holds a candidate tells a live key from an example.

Uses DataFrame operations only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import read_documents, staged


@dataclass(frozen=True)
class SecretKind:
    """A pattern for candidates; ``group`` holds the secret value, which needs ``least`` characters.

    Every match contains one of ``needs``, so texts without any are not searched (none given: all are).
    """
    name: str
    pattern: str
    group: int
    least: int
    needs: tuple[str, ...] = ()
    sure: bool = True  # kept whoever holds it; otherwise only if it looks live


KINDS = (
    SecretKind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", 2, 8, (":", "=")),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}", 0, 16, ("AKIA",)),
    SecretKind("hex", r"[0-9a-f]{32,}+", 0, 32),
    # Publicly documented prefixes of service tokens.
    SecretKind("issued", r"(?<![A-Za-z0-9])(?:gh[opsu]_|glpat-|xox[abprs]-|AIza|sk-)[A-Za-z0-9_-]+", 0, 20,
               ("_", "-", "AIza"), sure=False),
)
MARK, OTHER = "\ue000", "\ue001"  # marks matches; a text's own marks are read as the other character
OWNERS_OF_EXAMPLE = 3


def _pieces(text: Column, kind: SecretKind) -> Column:
    """The text cut at the matches of a pattern, matches at odd places.

    A piece has its length; a match also has ``secret`` (SHA-256 of its value, NULL if that is too
    short) and ``varied`` (the value mixes letters and digits without much repetition).
    """
    def piece(part, i):
        value = F.when(i % 2 == 1, F.regexp_extract(part, kind.pattern, kind.group))
        return F.struct(F.length(part).alias("length"),
                        F.when(F.length(value) >= kind.least, F.sha2(value, 256)).alias("secret"),
                        (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
                         & (F.size(F.array_distinct(F.split(value, ""))) >= 8)).alias("varied"))

    return F.transform(F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK), piece)


def matches(text: Column, kinds=KINDS) -> Column:
    """For each kind that the text has matches of: (rank, pieces)."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(OTHER))

    def pieces(kind):
        if not kind.needs:
            return _pieces(text, kind)
        return F.when(reduce(or_, [F.contains(text, F.lit(part)) for part in kind.needs]), _pieces(text, kind))

    found = F.array(*[F.struct(F.lit(rank).alias("rank"), pieces(kind).alias("pieces")) for rank, kind in enumerate(kinds)])
    return F.filter(found, lambda f: F.size(f["pieces"]) > 1)


def located(rows: DataFrame, kinds=KINDS) -> DataFrame:
    """One row per candidate: the columns of ``rows`` but ``found``, and rank, kind, sure, start, end, secret, varied.

    Positions are code points, the end exclusive: running totals of the pieces' lengths.
    """
    keys = [c for c in rows.columns if c != "found"]
    pieces = rows.select(*keys, F.explode("found").alias("f")).select(
        *keys, "f.rank", F.posexplode("f.pieces").alias("at", "piece"))
    end = F.sum("piece.length").over(Window.partitionBy("row", "rank").orderBy("at"))
    names = F.array(*[F.struct(F.lit(k.name).alias("kind"), F.lit(k.sure).alias("sure")) for k in kinds])
    return (pieces.withColumn("end", end).filter("piece.secret IS NOT NULL").withColumn("k", F.get(names, "rank"))
            .select(*keys, "rank", "k.kind", "k.sure", (F.col("end") - F.col("piece.length")).alias("start"), "end",
                    "piece.secret", "piece.varied"))


def ownership(found: DataFrame) -> DataFrame:
    """Per secret: occurrences and distinct repositories and owners.

    Counts go up in steps (repository, owner, secret), each combined before its shuffle, so a value
    that is copied everywhere costs no task more than its share.
    """
    repos = found.groupBy("secret", "owner", "repo").agg(F.count("*").alias("n"))
    owners = repos.groupBy("secret", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repos"))
    return owners.groupBy("secret").agg(F.sum("n").alias("occurrences"), F.sum("repos").alias("repos"),
                                        F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repo_col: str = "doc_id",
                 kinds=KINDS, example_owners: int = OWNERS_OF_EXAMPLE) -> DataFrame:
    """The other columns of ``docs`` under ``doc``, and ``spans``: the secrets of its text by start, then kind.

    A span has start, rank, end, kind, sure, secret (SHA-256 of the value), occurrences, repos,
    owners and class: ``example`` if at least ``example_owners`` owners hold the value, ``live`` if
    fewer do and it looks random, else ``weak``.  Kinds that are not sure are kept only if live.
    Matches are leftmost and do not overlap within a kind; one with too short a value is dropped
    without another try.  NULL and empty texts have no spans, NULL owners and repositories count as
    one each, repeated rows each keep their row, an empty table gives an empty result.
    """
    # Row numbers may change when a task runs again, so they are written down with what was found.
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo"),
        F.struct(*[f"`{c}`" for c in docs.columns if c != text_col]).alias("doc"), matches(F.col(text_col), kinds).alias("found")),
        "secret-matches")
    found = staged(located(rows.drop("doc"), kinds), "secrets")
    judged = found.join(ownership(found), "secret").withColumn(
        "class", F.when(F.col("owners") >= example_owners, "example").when(F.col("varied"), "live").otherwise("weak"))
    spans = judged.filter(F.col("sure") | (F.col("class") == "live")).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "rank", "end", "kind", "sure", "secret", "occurrences", "repos", "owners", "class")))
        .alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "doc").join(spans, "row", "left").select("doc", F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source counts as the owner of its documents."""
    found = find_secrets(read_documents(spark, data_dir).select("doc_id", "text", "source"))

    def count(field, value):
        return F.size(F.filter("spans", lambda s: s[field] == value)).cast("long")

    return found.select(
        "doc.doc_id", *[count("kind", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(F.filter("spans", lambda s: s["sure"])), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count("class", "live").alias("n_live"), count("class", "example").alias("n_example"))

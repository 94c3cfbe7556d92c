"""Personal data: labelers vote on candidate spans, EM weighs them, and a classifier decides.

Exact patterns give the sure spans.  Looser patterns propose more; whether those are personal data is
learned from how the labelers agree over the whole corpus, without labelled data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import read_documents, small_batches, staged

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "context", "gazetteer", "form", "counter")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Greedy digit runs never give digits back to a later match, so a match can only begin where a run does.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPELLED_AT = re.compile(r"\x20?[\[({]\x20?at\x20?[\])}]\x20?", re.I)
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\x20?(?:\.|[\[({]\x20?dot\x20?[\])}])\x20?[A-Za-z0-9-]++)+", re.I)
NATIONAL = re.compile(r"(?<![0-9A-Za-z.,+/-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[0-9]{3})(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![0-9A-Za-z])")

# Words just before a span that speak for its kind, and words that speak against personal data.
CONTEXT = {
    "email": {"email", "e-mail", "mail", "contact", "write", "correo", "courriel", "kontakt"},
    "ip": {"ip", "address", "host", "server", "client", "login", "from"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "mobil", "appel", "llame",
              "tél", "téléphone", "teléfono", "móvil"},
}
COUNTER = {"version", "isbn", "issn", "order", "invoice", "item", "page", "pages", "no", "nr", "id", "chapter", "section",
           "date", "year", "serial", "part", "ticket", "ref"}
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at"}


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    exact: bool


def passes_luhn(digits: str) -> bool:
    """Luhn's check: every second digit from the right doubled, digit sums added, total divisible by 10."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str, at_sign: re.Pattern | str, domain: re.Pattern):
    """Local part, at sign, domain: found from the at sign, so long runs of other text cost nothing."""
    done = 0
    for at in re.finditer(at_sign, text):
        if at.start() < done:
            continue
        before = text[done:at.start()]
        start = done + len(before.rstrip(LOCAL))
        after = domain.match(text, at.end())
        if start < at.start() and after:
            yield start, after.end()
            done = after.end()
        elif start == at.start() or not after:
            done = max(done, start)


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns: leftmost, non-overlapping per kind; failing matches are dropped."""
    found = [Span("email", a, b, True) for a, b in _emails(text, "@", DOMAIN)] if "@" in text else []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            parts = [p.lstrip("0") for p in match[0].split(".")]
            if (all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
                    if kind == "ip" else 13 <= len(digits) <= 19 and passes_luhn(digits)
                    if kind == "card" else 9 <= len(digits) <= 15):
                found.append(Span(kind, match.start(), match.end(), True))
    return found


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates of looser patterns that touch no exact span: spelled-out addresses and national phone numbers."""
    spelled = [Span("email", a, b, False) for a, b in _emails(text, SPELLED_AT, SPELLED_DOMAIN)]
    national = [Span("phone", m.start(), m.end(), False) for m in NATIONAL.finditer(text)
                if 7 <= len(re.sub("[^0-9]", "", m[0])) <= 12]
    edges = sorted((s.start, s.end) for s in taken)
    starts = np.array([a for a, _ in edges])
    ends = np.maximum.accumulate([b for _, b in edges]) if edges else np.array([], int)

    def free(span):
        before = np.searchsorted(starts, span.end)
        return not before or ends[before - 1] <= span.start

    return [s for s in [*spelled, *national] if free(s)]


def votes(text: str, span: Span) -> tuple[int, ...]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""
    value = text[span.start:span.end]
    digits = re.sub("[^0-9]", "", value)
    words = {w.strip(".:,;#(\"'").lower() for w in text[max(0, span.start - 40):span.start].split()[-3:]}
    if span.kind == "email":
        known = 1 if re.split(r"[^A-Za-z0-9]+", value.rstrip("])}"))[-1].lower() in TOP_DOMAINS else -1
        form = 1 if len(value) <= 80 else -1
    elif span.kind == "phone":
        known = 1 if value[0] in "+(" or value[0] == "0" else 0
        groups = [len(g) for g in re.findall("[0-9]+", value)]
        form = -1 if re.fullmatch(r"[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}", value) or len(digits) < 8 else (
            1 if len(groups) <= 5 else 0)
    elif span.kind == "card":
        known, form = 1 if digits[0] in "3456" else -1, 1 if len(digits) in (15, 16) else 0
    else:
        known, form = -1 if digits[:1] == "0" else 1, 1
    return (int(span.exact), int(bool(words & CONTEXT[span.kind])), known, form, -int(bool(words & COUNTER)))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Two classes; given the class, labelers vote independently with reliabilities of their own.
    Starts from the majority of votes.
    """
    truth = 1 / (1 + np.exp(-patterns.sum(axis=1)))
    hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for weight in (truth * counts, (1 - truth) * counts):
            given = np.einsum("p,plv->lv", weight, hot) + 0.5
            given /= given.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", hot, np.log(given)))
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return truth


def train(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights (bias last) of a logistic regression on estimated labels, by Newton steps with a small penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (truth - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


SPAN_TYPE = pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()),
                       *[(name, pa.int32()) for name in LABELERS]])


def labelled_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, spans) per document: all candidates with their votes, by kind, then start."""
    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                exact = exact_spans(text)
                spans = sorted([*exact, *loose_spans(text, exact)], key=lambda s: (KINDS.index(s.kind), s.start))
                rows.append([dict(zip(SPAN_TYPE.names, (KINDS.index(s.kind), s.start, s.end, s.exact, *votes(text, s))))
                             for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(SPAN_TYPE))], ["id", "spans"])

    fields = ", ".join(["rank: int, start: int, end: int, exact: boolean", *[f"{name}: int" for name in LABELERS]])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id long, spans array<struct<{fields}>>")


def fit(spans: DataFrame) -> np.ndarray:
    """Fit the span classifier to all candidates (one row each); only vote patterns, at most
    3 to the number of labelers, reach the driver."""
    table = spans.groupBy(*LABELERS).count().collect()
    if not table:
        return np.zeros(len(LABELERS) + 1)
    rows = np.array([tuple(r) for r in sorted(table)], float)
    patterns, counts = rows[:, :-1], rows[:, -1]
    return train(patterns, estimate(patterns, counts), counts)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, spans) per document: exact spans, and candidates that the classifier accepts.

    Spans have rank (place in KINDS), start, end (code points, end exclusive), exact and the votes.
    NULL and empty texts have no spans; repeated rows each keep their row.
    """
    found = staged(labelled_spans(docs, id_col, text_col), "personal-data")
    weights = fit(found.select(F.explode("spans").alias("s")).select("s.*"))

    def accepted(span) -> Column:
        score = F.lit(float(weights[-1]))
        for name, weight in zip(LABELERS, weights):
            score = score + span[name] * float(weight)
        return span["exact"] | (score > 0)

    return found.select("id", F.filter("spans", accepted).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: sure spans counted by kind, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir))

    def count(rank):
        return F.size(F.filter("spans", lambda s: s["exact"] & (s["rank"] == rank))).cast("long")

    return found.select(F.col("id").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(_listed(F.filter("spans", lambda s: s["exact"])), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))

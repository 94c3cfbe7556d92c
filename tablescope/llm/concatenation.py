"""Packing by concatenating and cutting: all documents as one row of tokens, cut into equal sequences.

The first pass encodes every document and counts the tokens of each partition; running totals over the partitions
then say where each document begins in the whole.  The second pass cuts the tokens at fixed places.  A task
writes the sequences it has in full; where a sequence goes on in another task, each writes its part as a
boundary record, and only those few are brought together.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescope.llm.common import byte_characters, read_documents, small_batches, staged, text_bytes

END_ID = 0
LENGTH = 1024
PIECES = "array<struct<doc_id:long,start:long,length:long,doc_tokens:long>>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """The ids that a tokenizers file gives for a text, without added special tokens.

    A plain byte-level tokenizer, whose merges stand in the order of their ids, is run by the faster tiktoken
    with the same vocabulary.  Texts that spell out a special token, and all other tokenizers, take the
    tokenizers library itself.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = self._fast(json.loads(tokenizer_json))

    def _fast(self, file: dict) -> tiktoken.Encoding | None:
        model, before = file["model"], file["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                 and not before.get("add_prefix_space") and not file["normalizer"] and not file["post_processor"]
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        if not plain:
            return None
        vocabulary, byte = model["vocab"], byte_characters()
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        return np.array(self.fast.encode_ordinary(text), self.dtype)


def encoded(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """First pass: (doc_id, part, before, size, ids) per document: its ids and the end id, as little-endian
    integers of 2 or 4 bytes, and how many tokens stand before it in its partition."""
    def run(batches):
        encode, before = Encoder(tokenizer_json), 0
        for batch in small_batches(batches, 200):
            ids = [np.append(encode(t.decode()), encode.dtype.type(end_id)) for t in text_bytes(batch.column(2))]
            sizes = np.array([len(i) for i in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(starts), pa.array(sizes),
                                              pa.array([i.tobytes() for i in ids], pa.binary())],
                                             ["doc_id", "part", "before", "size", "ids"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.spark_partition_id().alias("part"),
                       F.col(f"`{text_col}`").alias("text"))
    return staged(rows.mapInArrow(run, "doc_id long, part int, before long, size long, ids binary"), "encoded-documents")


def _cut(length: int):
    def run(batches):
        begin = here = 0
        parts, pieces, rows = [], [], []

        def close():
            if parts:
                rows.append((begin // length, begin % length, b"".join(parts), list(pieces)))
                parts.clear()
                pieces.clear()

        def ready():
            out = pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
            rows.clear()
            return out

        schema = pa.schema([("sequence_id", pa.int64()), ("at", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(pa.struct(
            [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens")])))])
        for batch in small_batches(batches, 200):
            for doc, start, size, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                width, at = len(ids) // size, 0
                while at < size:
                    if start + at != here or not parts:
                        close()
                        begin = here = start + at
                    take = min(length - here % length, size - at)
                    parts.append(ids[at * width:(at + take) * width])
                    pieces.append({"doc_id": doc, "start": at, "length": take, "doc_tokens": size})
                    at, here = at + take, here + take
                    if here % length == 0:
                        close()
                if len(rows) >= 500:
                    yield ready()
        close()
        yield ready()
    return run


def packed_sequences(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, length: int = LENGTH,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (sequence_id, ids, pieces) per sequence of ``length`` tokens; only the last one may be shorter.

    ``ids`` holds little-endian integers of 2 bytes, or 4 for a vocabulary over 65,536.  ``pieces`` lists the
    documents in it, in order: doc_id, start (its tokens in earlier sequences), length and doc_tokens.
    Documents keep the order of the table.  A NULL or empty text is just the end id, repeated rows are
    packed each time, and an empty table gives no sequences.
    """
    tokens = encoded(docs, tokenizer_json, end_id, id_col, text_col)
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("size")).alias("total"))
    # One row per partition of the first pass, however large the table.
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    placed = tokens.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "size", "ids")
    cut = staged(placed.mapInArrow(_cut(length), f"sequence_id long, at long, ids binary, pieces {PIECES}"), "sequences")
    count = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    whole = cut.filter(count == length).select("sequence_id", "ids", "pieces")
    parts = F.array_sort(F.collect_list(F.struct("at", "ids", "pieces")))
    joined = cut.filter(count < length).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"))
    return whole.union(joined)


def piece_index(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document in ``packed_sequences``: where it lies, a checksum of its ids as unsigned
    32-bit integers, and whether the document goes on in the next sequence."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "continues"]

    def run(batches):
        for batch in small_batches(batches, 500):
            rows = []
            for sequence, data, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(data, f"<u{len(data) // sum(p['length'] for p in pieces)}").astype("<u4")
                at = 0
                for p in pieces:
                    rows.append((p["doc_id"], p["start"], p["length"], zlib.crc32(ids[at:at + p["length"]]), p["doc_tokens"],
                                 sequence, at, p["start"] + p["length"] < p["doc_tokens"]))
                    at += p["length"]
            if rows:
                *numbers, goes_on = zip(*rows)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(goes_on)], names)

    return sequences.mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", continues boolean")


def byte_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and list every piece."""
    return piece_index(packed_sequences(read_documents(spark, data_dir).select("doc_id", "text"), byte_tokenizer()))

"""Token-ID output: documents packed into equal-length sequences in Arrow stream files.

Each file is an Arrow IPC stream.  A row is one sequence: ``ids`` and the masks ``real`` (false on the
padding that ends a file) and ``first`` (true on a document's first token) are fixed-size lists, and
``docs`` names the documents that begin in the sequence.  Every batch but the last has the same
number of rows, so sequence i of a memory-mapped file is row ``i % rows`` of batch ``i // rows``, read
without copying.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescope.llm.common import byte_characters, read_documents, small_batches, staged, text_bytes
from tablescope.session import work_path

END_ID = 2
SEQUENCE = 2048   # tokens of a sequence
ROWS = 256        # sequences of a batch
MEMO_WORDS = 400_000  # encoded words a task remembers at a time
SEPARATOR = "\0"
END = "\x01"
PLAIN = re.compile(b"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")  # small letters of Latin-1 in UTF-8
ACCENTS = b"\xcc"  # the first byte of the accents that can join an ASCII letter
IGNORES_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PARTS_WORDS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # no apostrophe: tokenizers keep endings such as 's together


class WordEncoder:
    """Encodes texts as a tokenizers file says, without added special tokens.

    The quick way is for tokenizers that compose accents, ignore case, drop white space and part words from
    punctuation; others take whole texts.  For such a tokenizer a text's ids are those of its words in turn, and those
    of a word are those of its stem and of the punctuation after it.  So each distinct piece is encoded once, many in one call
    with a separator between them that has an id of its own.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy; threads cost memory
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memo: dict[bytes, bytes] = {}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.by_word = [json.loads(tokenizer_json)[k] for k in ("normalizer", "pre_tokenizer")] == [IGNORES_CASE, PARTS_WORDS]
        self.separator = self._ids(SEPARATOR)[0] if self.by_word else None
        self.plain = self._plain_words(json.loads(tokenizer_json)["model"]) if self.by_word else None
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_words(self, model: dict) -> tiktoken.Encoding | None:
        """A quick encoder for words of small Latin letters, each followed by END, with the same vocabulary and ids.

        In the file, a suffix marks tokens that end a word; here END stands for it.  The ids of single bytes with the
        suffix come before those of all merges, so END is merged first, as it must be.
        """
        suffix, byte = model["end_of_word_suffix"], byte_characters()
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        ends = [i for token, i in model["vocab"].items() if token[1:] == suffix]
        if not suffix or merged != sorted(merged) or len(ends) != 256 or max(ends) > min(merged):
            return None
        ranks = {}
        for token, i in model["vocab"].items():
            stem = token.removesuffix(suffix)
            if set(stem) <= byte.keys() and not token.startswith("<|"):
                ranks[bytes(byte[c] for c in stem) + END.encode() * (stem != token)] = i
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        return tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, pieces: list[bytes]) -> None:
        if self.plain:
            words = [p for p in pieces if PLAIN.fullmatch(p)]
            if words:
                ids = np.array(self.plain.encode_ordinary((END.encode().join(words) + END.encode()).decode()), self.dtype)
                edges = ((np.flatnonzero(self.is_end[ids]) + 1) * ids.itemsize).tolist()
                data = ids.tobytes()
                self.memo.update(zip(words, (data[a:b] for a, b in zip([0, *edges], edges))))
                pieces = [p for p in pieces if p not in self.memo]
        alone = [p for p in pieces if SEPARATOR.encode() in p]
        self.memo.update((p, np.array(self._ids(p.decode()), self.dtype).tobytes()) for p in alone)
        pieces = [p for p in pieces if p not in self.memo]
        joint = f" {SEPARATOR} ".encode()
        groups = [pieces[i:i + 50] for i in range(0, len(pieces), 50)]
        joined = [joint.join(g).decode() for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            edges = np.flatnonzero(ids == self.separator).tolist()
            data, width = ids.tobytes(), ids.itemsize
            for piece, a, b in zip(group, [0, *(e + 1 for e in edges)], [*edges, len(ids)]):
                self.memo[piece] = data[a * width:b * width]

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(self._ids(t.decode()), self.dtype) for t in texts]
        lowered = [t.lower() for t in texts]
        # Special tokens written out in a text count only in their own case, so such a text is encoded as it is.
        special = {i for i, t in enumerate(lowered) if any(s in t for s in self.special)}
        # A capital can lack the accented form that its small letter has, so before separate accents case counts.
        split = [[] if i in special else (texts[i] if ACCENTS in texts[i] else t).split() for i, t in enumerate(lowered)]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        whole, parted = set(), {}
        for word in set().union(*split).difference(self.memo):
            stem = word.rstrip(PUNCTUATION)
            if stem != word and stem[-1:].isalnum():
                parted[word] = stem, word[len(stem):]
            else:
                whole.add(word)
        whole.update(p for pair in parted.values() for p in pair if p not in self.memo)
        self._learn(list(whole))
        for word, (stem, end) in parted.items():
            self.memo[word] = self.memo[stem] + self.memo[end]
        return [np.array(self._ids(texts[i].decode()), self.dtype) if i in special else
                np.frombuffer(b"".join(map(self.memo.__getitem__, words)), self.dtype) for i, words in enumerate(split)]


def schema(dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("real", pa.list_(pa.bool_(), length)),
                      ("first", pa.list_(pa.bool_(), length)), ("docs", pa.list_(pa.int64()))])


class SequenceWriter:
    """Appends documents to one file; holds one batch in memory."""

    def __init__(self, sink, dtype, length: int, rows: int):
        self.length, self.rows, self.schema = length, rows, schema(dtype, length)
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.ids = np.zeros(length * rows, dtype)
        self.first = np.zeros(length * rows, bool)
        self.starts: list[tuple[int, int | None]] = []
        self.used = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.first[self.used] = True
        self.starts.append((self.used, doc_id))
        self.total += len(ids)
        while len(ids):
            part = ids[:len(self.ids) - self.used]
            self.ids[self.used:self.used + len(part)] = part
            self.used += len(part)
            ids = ids[len(part):]
            if self.used == len(self.ids):
                self._write()

    def _write(self) -> None:
        rows = -(-self.used // self.length)
        slots = rows * self.length
        self.ids[self.used:] = 0
        at = np.searchsorted([s for s, _ in self.starts], np.arange(rows + 1) * self.length)
        docs = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array([d for _, d in self.starts], pa.int64()))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                 for x in (self.ids[:slots], np.arange(slots) < self.used, self.first[:slots])]
        self.writer.write_batch(pa.RecordBatch.from_arrays([*lists, docs], schema=self.schema))
        self.first[:] = False
        self.starts, self.used = [], 0

    def close(self) -> None:
        if self.used:
            self._write()
        self.writer.close()


def open_batches(path: str):
    """The batches of a file; local files are memory-mapped, so their values are not copied."""
    system, name = fs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    with source, pa.ipc.open_stream(source) as reader:
        yield from reader


def read_tokens(path: str):
    """Yield (doc id, ids) for each document of a file, in order."""
    doc, parts = None, []
    for batch in open_batches(path):
        ids = batch.column("ids").flatten().to_numpy()
        used = int(np.count_nonzero(batch.column("real").flatten().to_numpy(zero_copy_only=False)))
        starts = np.flatnonzero(batch.column("first").flatten().to_numpy(zero_copy_only=False))
        edges = [*starts.tolist(), used]
        if edges[0]:
            parts.append(ids[:edges[0]].copy())
        for name, begin, end in zip(batch.column("docs").flatten().to_pylist(), edges, edges[1:]):
            if parts:
                yield doc, np.concatenate(parts)
            doc, parts = name, [ids[begin:end].copy()]
    if parts:
        yield doc, np.concatenate(parts)


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID, length: int = SEQUENCE,
                    rows: int = ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in ascending id order (NULL first) and return one row per file:
    part (its place in the order), path, tokens.

    ``folder`` must be a path that all executors and pyarrow can reach.  A NULL or empty text is just
    the end id.  Rows with equal ids are ordered by a hash of their text.  Each attempt at a task
    writes a file of its own name; only files listed in the returned table count, so lost executors
    leave no wrong data.  An empty table gives an empty list.
    """
    if "://" not in folder and not folder.startswith("file:"):
        folder = "file://" + os.path.abspath(folder)

    def run(batches):
        encode, writer, path = WordEncoder(tokenizer_json), None, f"{folder}/{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], encode.dtype)
        part = None
        for batch in small_batches(batches, 200):
            if not batch.num_rows:
                continue
            if writer is None:
                part = batch.column(2)[0].as_py()
                system, name = fs.FileSystem.from_uri(path)
                system.create_dir(os.path.dirname(name), recursive=True)
                sink = system.open_output_stream(name)
                writer = SequenceWriter(sink, encode.dtype, length, rows)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(list(text_bytes(batch.column(1))))):
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "tokens": [writer.total]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
               .select("id", "text", F.spark_partition_id().cast("long").alias("part")))
    return staged(ordered.mapInArrow(run, "part long, path string, tokens long"), "token-files")


def read_index(files: DataFrame) -> DataFrame:
    """Read the listed files back: one row (id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the tokens of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc, ids in read_tokens(path):
                    rows.append((doc, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["id", "start", "n_tokens", "ids_crc32"])

    # One row per file: a running total over a table as long as the list of files.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    count = max(1, files.count())
    return files.select("path", before.alias("start")).repartition(count).mapInArrow(
        run, "id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_output(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into a new folder of token files and index them."""
    folder = work_path(docs.sparkSession, "tokens")
    return read_index(write_sequences(docs, folder, tokenizer_json())).withColumnRenamed("id", "doc_id")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files written from all documents, with a checksum of its ids."""
    return token_output(read_documents(spark, data_dir))

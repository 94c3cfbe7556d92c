"""Packing by concatenation against the tokenizer itself and a plain cut; all texts are made up."""

import json
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tablescope.llm import concatenation

SCHEMA = "doc_id long, text string, ids string, part string, size long"


@pytest.fixture(scope="module")
def tokenizer():
    return concatenation.byte_tokenizer()


def test_encoder_gives_the_ids_of_the_tokenizer(tokenizer):
    encode = concatenation.Encoder(tokenizer)
    assert encode.fast is not None
    rng = random.Random(1)
    parts = ["a", "B", "é", "J̌", "'s", "don't", "...", ",", "12", "\0", " ", "  ", "\n", " ", " ", "中", "🙂",
             "<|endoftext|>", "<|EndOfText|>", "ing", "th", "er", "́"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_are_run_as_they_are(tokenizer):
    file = json.loads(tokenizer)
    file["normalizer"] = {"type": "Lowercase"}
    encode = concatenation.Encoder(json.dumps(file))
    assert encode.fast is None and encode("ABC def").tolist() == concatenation.Encoder(tokenizer)("abc def").tolist()


@pytest.mark.parametrize("length", [16, 1024])
def test_pieces_tile_the_sequences_and_give_back_every_document(spark, tokenizer, length):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["river", "stone", "Über", "x1"]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    rows = [(i, t, "a", "b", 1) for i, t in enumerate(texts)] + [
        (900, None, None, None, None), (901, "", "", "", 0), (None, "no id", "", "", 0), (5, texts[5], "a", "b", 1), (902, "far " * 5000, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sequences = concatenation.packed_sequences(docs, tokenizer, length=length)
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u2") for r in sequences.collect()}
    assert sorted(ids) == list(range(len(ids))) and all(len(ids[i]) == length for i in range(len(ids) - 1))
    pieces = concatenation.piece_index(sequences).collect()
    found, ends = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and p.continues == (p.start + p.length < p.doc_tokens)
        ends[p.sequence_id] += p.length
        part = ids[p.sequence_id][p.offset:p.offset + p.length]
        assert p.ids_crc32 == zlib.crc32(part.astype("<u4").tobytes())
        found.setdefault((p.doc_id, p.sequence_id * length + p.offset - p.start), []).append(part)
    assert ends == {i: len(x) for i, x in ids.items()}
    encode = concatenation.Encoder(tokenizer).tokenizer
    want = Counter((i, tuple(encode.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, *_ in rows)
    assert Counter((doc, tuple(np.concatenate(parts).tolist())) for (doc, _), parts in found.items()) == want


def test_no_documents_give_no_sequences(spark, tokenizer):
    sequences = concatenation.packed_sequences(spark.createDataFrame([], SCHEMA), tokenizer)
    assert sequences.count() == 0 and concatenation.piece_index(sequences).count() == 0

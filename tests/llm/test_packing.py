"""Packing: every token in one piece, sequences without gaps, little padding."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from spindle.llm.packing import pack, plan_packing

SCHEMA = "doc_id long, text string, length string"


def test_pieces_cover_documents_and_fill_sequences(spark):
    texts = ["word " * n for n in (0, 1, 3, 700, 1023, 1024, 1500, 5000)] + [None, "a<|endoftext|>b", "é\n\n ü", "x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts * 3)]
    got = pack(spark.createDataFrame(rows, SCHEMA).repartition(4), window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for piece in sorted((p for p in got if p.doc_id == doc_id), key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for piece in got:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256


def test_plan_uses_each_piece_once_with_little_padding():
    # short pieces are commoner than long ones, as the tails of documents are
    histogram = (np.random.default_rng(3).integers(0, 400, 1025) * np.linspace(2, 0.2, 1025)).astype(int)
    histogram[0] = 0
    plan = plan_packing(histogram, 1024)
    total = histogram @ np.arange(1025)
    used = {}
    for length in np.unique(plan.length):
        own = np.flatnonzero(plan.length == length)
        assert plan.first[own[0]] == 0
        for i, after in zip(own, [*plan.first[own[1:]], histogram[length]]):
            for k in range(after - plan.first[i]):
                used[plan.sequence[i] + k] = used.get(plan.sequence[i] + k, 0) + length
    assert sum(used.values()) == total and max(used.values()) <= 1024
    assert len(used) <= total / 1024 * 1.01 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0

"""Token ids and counts against the tokenizer libraries, and packing plans against their rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from comanda.llm.packing import pack_documents, plan_sequences
from comanda.llm.tokens import SPLIT_PATTERN, byte_bpe, count_tokens, decode_ids, encode_texts, json_tokenizer, piece_counter, read_ranks
from tests.llm.rows import documents, frame


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(5)
    made = ["".join(pick.choice(list("ab '1\n\t .é日▁s\x00\x85 ")) for _ in range(pick.randrange(30))) for _ in range(3000)]
    return [t or "" for _, t in documents()] + made + ["<|endoftext|> x<|endoftext|>", "<s></s>", "x" * 3000, "don't we'll"]


def test_ids_equal_the_libraries(texts):
    path = file("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(read_ranks(path))})
    assert byte_bpe(path).encode(texts) == [np.array(own.encode_ordinary(t), np.int32).tobytes() for t in texts]
    path = file("byte_bpe_50k.json")
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert json_tokenizer(path).encode(texts) == [np.array(x.ids, np.uint32).tobytes() for x in want]


def test_counts_equal_the_library(spark, texts):
    path = file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert piece_counter(path).count(texts) == [len(x) for x in model.encode(texts)]
    rows = documents()
    got = count_tokens(frame(spark, rows).selectExpr("*", "'old' as n_tokens"), path).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in got] == [
        (i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows]


def test_round_trip(spark):
    path, rows = file("byte_bpe_multi_50k.tiktoken"), documents()
    got = decode_ids(encode_texts(frame(spark, rows), path), path).collect()
    assert [(r.doc_id, bytes(r.decoded)) for r in got] == [(i, (t or "").encode()) for i, t in rows]
    assert encode_texts(frame(spark, []), path).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_hold_every_piece_once(seed):
    pick = np.random.default_rng(seed)
    counts = np.zeros(257, int)
    for length in pick.integers(1, 257, 40 * seed):
        counts[length] += int(pick.integers(1, 2000))
    held = np.zeros(257, int)
    plan = plan_sequences(counts, 256)
    for number, lengths in plan:
        assert number > 0 and sum(lengths) <= 256
        for length in lengths:
            held[length] += number
    assert (held == counts).all()
    least = -(-int((counts * np.arange(257)).sum()) // 256)
    assert sum(n for n, _ in plan) <= 1.1 * least + 2


def test_packed_documents(spark):
    rows, path, capacity = documents(), file("byte_bpe_50k.json"), 512
    got = pack_documents(frame(spark, rows), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert pack_documents(frame(spark, []), path).count() == 0

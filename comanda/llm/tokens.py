"""Token ids and token counts of whole texts with public tokenizer files.

Natural text repeats its words, so texts are split where no token can span the
cut, and each distinct part is encoded once for many texts. Splitting and
looking up costs a fraction of encoding every text anew, and the ids are the
ones that encoding the whole text gives.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from comanda.llm.shingles import slices, text_bytes

#: Splits text before byte-level BPE: contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words or parts of texts whose result a worker process remembers.
REMEMBERED = 1 << 19


def output_schema(df: DataFrame, kept: list[str], *new: str) -> StructType:
    """Some columns of ``df`` as they are, and new ones, each given as "name type"."""
    return StructType([*(df.schema[c] for c in kept), *StructType.fromDDL(", ".join(new)).fields])


class Parts:
    """Results of encoding parts of texts, each distinct part encoded once."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode
        self.known: dict = {}

    def of(self, texts: list[list[str]]) -> Iterator[Iterator]:
        """For each text, given as its parts, the results of the parts in order."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        new = list(dict.fromkeys(p for parts in texts for p in parts if p not in known))
        known.update(zip(new, self.encode(new) if new else [], strict=True))
        return (map(known.__getitem__, parts) for parts in texts)


def balanced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches that hold about as many bytes of text each, and their texts; null is empty."""
    for batch in batches:
        texts = batch.column(column)
        for first, last in slices(text_bytes(texts)[1]):
            yield (batch.slice(first, last - first),
                   [t or "" for t in texts.slice(first, last - first).to_pylist()])


def byte_letters() -> list[str]:
    """A printable character for every byte: its own if printable, else one from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a file of ranks, in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} aren't 0, 1, 2, ...")
    return [token for _, token in ranked]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model that merges as the ranked vocabulary does.

    Each piece is a token with its bytes written as letters, scored by its
    negative rank, so the best merge is the one of lowest rank. Text isn't
    normalised in any way. The unknown piece comes last and is never used.
    """
    letters = byte_letters()
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Words(dict):
    """Ids of words that follow a space, computed when first asked for; common words stay known."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise AdjoiningSpace
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text.

        Where white space meets white space, tokens depend on the whole run, so
        such a text isn't taken word by word.
        """
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace() or not first and rest:
                raise AdjoiningSpace
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except AdjoiningSpace:
            return self.encode(text)


class AdjoiningSpace(Exception):
    """White space on both sides of a cut."""


class ByteBpe:
    """Byte-level BPE ids of texts by a file of ranks, computed by sentencepiece."""

    def __init__(self, path: str):
        self.vocabulary = read_ranks(path)
        self.whole = {token: array("i", [rank]).tobytes() for rank, token in enumerate(self.vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.vocabulary))
        self.letters = dict(enumerate(byte_letters()))
        self.split = regex.compile(SPLIT_PATTERN)
        self.words = Words(self._encode)

    def _encode(self, text: str) -> bytes:
        """Ids of each match of the split pattern; a match that is a token needs no merging."""
        found = []
        for part in self.split.findall(text):
            raw = part.encode()
            found.append(self.whole.get(raw) or array(
                "i", self.model.EncodeAsIds(raw.decode("latin-1").translate(self.letters))).tobytes())
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        return [self.words.of(t) for t in texts]


@lru_cache(2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for all tasks that a worker process runs."""
    return ByteBpe(path)


def _ids_array(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Byte-level BPE ids of every text: the other columns of ``docs`` but text, and ids (array<int>).

    A null or empty text has no ids. A column of ``docs`` that is called ids is
    replaced. Empty input gives no rows. ``ranks_path`` must be readable on the
    executors; each task builds its model from it.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch, texts in balanced(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), _ids_array(bpe.encode(texts))],
                                             [*others, "ids"])

    return docs.select(*others, "text").mapInArrow(encode, output_schema(docs, others, "ids array<int>"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that ids stand for: all columns of ``encoded``, and decoded (binary).

    The bytes of all tokens are laid out once, and gathered by id. Null or empty
    ids give no bytes. A column called decoded is replaced.
    """
    others = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_ranks(ranks_path)
        letters = np.frombuffer(b"".join(vocabulary), np.uint8)
        lengths = np.array([len(t) for t in vocabulary])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = []
                for ids in part.column("ids"):
                    ids = np.zeros(0, np.int64) if ids.values is None else ids.values.to_numpy(zero_copy_only=False)
                    n = lengths[ids]
                    shift = starts[ids] - (np.cumsum(n) - n)
                    texts.append(letters[np.repeat(shift, n) + np.arange(n.sum())].tobytes())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(texts, pa.binary())],
                                                 [*others, "decoded"])

    return encoded.select(*others).mapInArrow(decode, output_schema(encoded, others, "decoded binary"))


class PieceCounter:
    """Numbers of tokens of a sentencepiece model, without marks for begin and end."""

    #: A single space between other characters; the model's own mark for it starts a token.
    BOUNDARY = re.compile("(?<=[^ ▁]) (?=[^ ▁])")

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # Both hold for models that split at white space and put a space before the text.
        self.safe = not any("▁" in p.lstrip("▁") for p in pieces) and self._adds_space()
        self.parts = Parts(lambda new: [len(x) for x in self.model.encode(new, num_threads=1)])

    def _adds_space(self) -> bool:
        apart = [self.model.encode(x) for x in ("a", "b", " b", "b ")]
        return all(self.model.encode(f"a {x}") == apart[0] + y
                   for x, y in zip(("b", " b", "b "), apart[1:], strict=True))

    def _split(self, text: str) -> list[str]:
        if not self.safe:
            return [text]
        parts = text.split(" ")
        return self.BOUNDARY.split(text) if "" in parts or "▁" in text else parts

    def count(self, texts: list[str]) -> list[int]:
        return [sum(n) for n in self.parts.of([self._split(t) for t in texts])]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Token counts of every text by a sentencepiece model: the other columns but text, n_bytes and n_tokens.

    Texts reach the model in batches of about the same number of bytes, and are
    split at boundaries that no token spans, so a very long text takes no more
    memory than many short ones. Only lengths leave the task. A null or empty
    text has 0 bytes and 0 tokens. Columns called n_bytes or n_tokens are
    replaced. Empty input gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for batch, texts in balanced(batches, "text"):
            size = np.diff(text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(size), pa.array(counter.count(texts), pa.int64())],
                [*others, "n_bytes", "n_tokens"])

    return docs.select(*others, "text").mapInArrow(count, output_schema(docs, others, "n_bytes long", "n_tokens long"))


@lru_cache(2)
def piece_counter(path: str) -> PieceCounter:
    """One counter for all tasks that a worker process runs."""
    return PieceCounter(path)


class JsonTokenizer:
    """Ids of texts by a byte-level BPE tokenizer in the JSON format, without added marks.

    When its merges are in the order of their ids, ids are ranks, and a faster
    encoder for ranks gives the same ids. Texts with strings of special tokens
    go to the tokenizer itself, which turns them into those tokens.
    """

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        special = self.model.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if i not in special}
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parts["model"]["merges"]]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if (parts["pre_tokenizer"] != plain or parts["normalizer"]
                or [vocabulary.get(m) for m in merges] != list(range(256, len(vocabulary)))):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer with ids in the order of its merges")
        self.ranks = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, special_tokens={},
                                       mergeable_ranks={bytes(byte[x] for x in t): i for t, i in vocabulary.items()})
        self.words = Words(lambda text: array("I", self.ranks.encode_ordinary(text)).tobytes())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        return [array("I", self.model.encode(t, add_special_tokens=False).ids).tobytes()
                if any(s in t for s in self.special) else self.words.of(t) for t in texts]


@lru_cache(2)
def json_tokenizer(path: str) -> JsonTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return JsonTokenizer(path)

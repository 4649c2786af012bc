"""Loaders for public tokenizer files, and encoders that convert string arrays to token id lists."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from swipewatch.llm.batches import to_list_array

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"

# tiktoken overflows its stack on very long words, so input is chunked to this many characters.
TIKTOKEN_MAX_RUN_LENGTH = 1024

# Pre-tokenization regex, applied before the BPE merges of a .tiktoken rank file.
TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lowercase Latin-1 letters, which are unchanged by Unicode normalisation.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

ENCODE_BATCH_SIZE = 128


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer."""

    encode_all: Callable[[list[str]], Iterable[Sequence[int]]]
    fallback_ids: Sequence[int] = ()
    """Byte-fallback token ids, used for characters missing from the vocabulary."""

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(strings), ENCODE_BATCH_SIZE):
            batch_ids = list(
                self.encode_all(strings[start : start + ENCODE_BATCH_SIZE].to_pylist())
            )
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.extend(map(len, batch_ids))
        return to_list_array(np.concatenate(ids), np.array(lengths, np.int64))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read on the driver and broadcast so executors need no local copy."""

    suffix: str
    content: Broadcast

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a .json, .model or .tiktoken file. Relative paths resolve in ``$TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LOADERS:
            raise ValueError(f"{path} is none of {', '.join(_LOADERS)}")
        return cls(file.suffix, spark.sparkContext.broadcast(file.read_bytes()))

    def encoder(self) -> Encoder:
        """Load the tokenizer. It adds no special tokens."""
        return _LOADERS[self.suffix](self.content.value)

    def pieces(self) -> list[bytes]:
        """Return the distinct pieces of a .model or .tiktoken file and all single bytes, sorted."""
        if self.suffix == ".tiktoken":
            pieces = set(_parse_bpe_ranks(self.content.value))
        else:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content.value)
            pieces = {
                model.id_to_piece(token)
                .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
                .encode()
                for token in range(len(model))
                if not (
                    model.is_byte(token)
                    or model.is_control(token)
                    or model.is_unknown(token)
                )
            }
        return sorted(pieces | {bytes([byte]) for byte in range(256)})


def _load_tokenizer(content: bytes) -> Encoder:
    """Load a Hugging Face tokenizer.

    Words made up of ``PLAIN_LETTERS`` take a fast path that calls the model directly, provided it
    returns the same ids as the full pipeline on a set of probe strings.
    """
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenize = tokenizer.model.tokenize
    byte_level = ByteLevel(add_prefix_space=False)
    byte_level_map = {
        ord(letter): byte_level.pre_tokenize_str(letter)[0][0]
        for letter in PLAIN_LETTERS
    }

    def encode_full(string: str) -> list[int]:
        return tokenizer.encode(string, add_special_tokens=False).ids

    def encode_fast(string: str) -> list[int]:
        if string.strip(PLAIN_LETTERS):
            return encode_full(string)
        return [token.id for token in tokenize(string.translate(byte_level_map))]

    probes = [PLAIN_LETTERS, *PLAIN_LETTERS]
    encode = (
        encode_fast
        if all(encode_fast(probe) == encode_full(probe) for probe in probes)
        else encode_full
    )
    return Encoder(lambda strings: map(encode, strings))


def _load_sentencepiece(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    fallback_ids = [token for token in range(len(model)) if model.is_byte(token)]
    return Encoder(lambda strings: model.encode(strings, num_threads=1), fallback_ids)


def _parse_bpe_ranks(content: bytes) -> dict[bytes, int]:
    lines = map(bytes.split, content.splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def _load_tiktoken(content: bytes) -> Encoder:
    """Load a tiktoken encoder that prepends a space to mark a word start, as SentencePiece does."""
    ranks = _parse_bpe_ranks(content)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fallback_ids = [
        ranks[piece]
        for piece in ranks
        if piece.decode(errors="ignore").encode() != piece
    ]

    def encode(string: str) -> list[int]:
        ids = encoding.encode_ordinary(f" {string[:TIKTOKEN_MAX_RUN_LENGTH]}")
        for start in range(
            TIKTOKEN_MAX_RUN_LENGTH, len(string), TIKTOKEN_MAX_RUN_LENGTH
        ):
            ids += encoding.encode_ordinary(
                string[start : start + TIKTOKEN_MAX_RUN_LENGTH]
            )
        return ids

    return Encoder(lambda strings: map(encode, strings), fallback_ids)


_LOADERS = {
    ".json": _load_tokenizer,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}

"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A text is split by the vocabulary's pattern, and each piece is encoded alone.
For every prefix of a piece there is exactly one token that can end its
encoding: the suffix token that is compatible with the last token of what comes
before it, where two tokens are compatible if merging their joined bytes gives
the two again. Storing that last token for each prefix gives an encoding in
time linear in the piece, makes an append exact without starting over, and
limits the work after an edit to the bytes behind it.

Token ids are kept as little-endian unsigned 32-bit integers in a binary
column, the layout that training data loaders map into memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose encoding a worker remembers; longer pieces are encoded each time.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 64
#: Texts encoded at once.
ROWS = 256


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default the byte-level one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Prefixes:
    """A growing piece of bytes, and the last token of each of its prefixes."""

    def __init__(self, codec: Codec, piece: bytes = b"") -> None:
        self.codec, self.piece, self.last = codec, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        self.replace(len(self.piece), len(self.piece), more)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes ``[start, stop)``; only prefixes behind ``start`` are redone."""
        piece = self.piece = self.piece[:start] + new + self.piece[stop:]
        last = self.last
        del last[start + 1 :]
        find, known, compatible, longest = self.codec.ranks.get, self.codec.pairs.get, self.codec.compatible, self.codec.longest
        for end in range(start + 1, len(piece) + 1):
            for begin in range(end - 1, max(end - longest, 0) - 1, -1):
                token = find(piece[begin:end])
                if token is not None:
                    fits = known((last[begin], token))
                    if fits or fits is None and compatible(last[begin], token):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def tokens(self) -> list[int]:
        """The encoding of the whole piece, read from its end."""
        if self.piece in self.codec.ranks:
            return [self.codec.ranks[self.piece]]
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end])
            end -= len(self.codec.tokens[out[-1]])
        return out[::-1]


class Codec(dict):
    """Encodes and decodes with one vocabulary; as a dict, it maps pieces to packed ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(PATTERN).findall

    def __reduce__(self):
        return Codec, (self.ranks,)

    def merged(self, piece: bytes) -> list[int]:
        """Plain merging, lowest rank first; used on the bytes of one or two tokens only."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: begin a piece) in an encoding."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        if before < 0:
            fits = self.merged(self.tokens[token]) == [token]
        else:
            fits = self.merged(self.tokens[before] + self.tokens[token]) == [before, token]
        self.pairs[before, token] = fits
        return fits

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        found = [whole] if whole is not None else Prefixes(self, data).tokens()
        packed = b"".join(map(self.packed.__getitem__, found))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class EncodedText:
    """A text with its pieces, kept encoded while it is appended to and edited."""

    def __init__(self, codec: Codec, text: str = "") -> None:
        self.codec, self.pieces = codec, codec.split(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def tokens(self) -> list[int]:
        return np.frombuffer(b"".join(map(self.codec.__getitem__, self.pieces)), "<u4").tolist()

    def append(self, more: str) -> None:
        """The split looks ahead at most two pieces, so only the last two are split again."""
        tail = "".join(self.pieces[-2:])
        self.pieces[-2:] = self.codec.split(tail + more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Replace characters ``[start, stop)``; splits again from two pieces before to where both splits meet."""
        ends = np.cumsum([0, *map(len, self.pieces)])
        first = max(int(np.searchsorted(ends, start, "right")) - 3, 0)
        text = self.text
        rest = text[ends[first] : start] + new + text[stop:]
        shift = len(new) - (stop - start)
        old = {int(end) + shift: i for i, end in enumerate(ends) if end >= stop}
        at, made = int(ends[first]), []
        for found in regex.finditer(PATTERN, rest):
            if at >= start + len(new) and at in old:
                self.pieces[first:] = made + self.pieces[old[at] :]
                return
            made.append(found.group())
            at += len(made[-1])
        self.pieces[first:] = made


def _with_column(documents: DataFrame, codec: Codec, source: str, target: str, name: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(codec)
    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c != target])
    schema = StructType([*kept.schema.fields, StructField(target, BinaryType())])
    at = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert, empty = getattr(shared.value, name), "" if name == "encode" else b""
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                made = pa.array([convert(x or empty) for x in part.column(at).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=schema.names)

    return kept.mapInArrow(run, schema)


def encode(documents: DataFrame, codec: Codec, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """The documents with their packed token ids in ``tokens_col``, which replaces a column of that name.

    A null text is encoded as an empty one. No special tokens are made: their
    strings are ordinary text.
    """
    return _with_column(documents, codec, text_col, tokens_col, "encode")


def decode(documents: DataFrame, codec: Codec, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """The documents with the bytes of their packed token ids in ``bytes_col``; null ids give no bytes."""
    return _with_column(documents, codec, tokens_col, bytes_col, "decode")


def token_digests(documents: DataFrame, codec: Codec) -> DataFrame:
    """Encode every text and decode it again; token count and digests of both results."""
    coded = decode(encode(documents.select("doc_id", "text"), codec).select("doc_id", "tokens"), codec)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark, sf_dir: str) -> DataFrame:
    """Tokens of every document of the tables in ``sf_dir``, by the vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), Codec(read_ranks()))

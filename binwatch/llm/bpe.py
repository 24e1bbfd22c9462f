"""Byte-pair encoding and decoding as streaming transducers.

Encoding a word from left to right never has to wait for its end. A merge is only ever
prevented or enabled by merges of lower rank next to it, so what stands far to the right can
change a token on the left only through a chain of adjoining merges with rising ranks. The
longest such chain in a merge list bounds how far ahead one has to look; a token that ends
that far before the last symbol read is final and is emitted at once. Memory thus depends on
the merge list, not on the text.

Decoding maps ids to bytes and bytes to text with a decoder that keeps an unfinished
character between calls.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwatch.llm.batches import read_texts, slices, tokenizer_file
from binwatch.llm.piece_encoder import PieceEncoder

#: How byte-level vocabularies split a text when they name no pattern of their own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """A merge list over token ids, with the lookahead that it needs."""

    def __init__(self, pairs: Iterable[tuple[int, int, int]]):
        """pairs: (left, right, merged) ids in order of rank, each merged id made by one pair."""
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        self.lookahead = 0
        length: dict[int, int] = {}
        first: dict[int, int] = {}  # the left part of a merged token
        reach: dict[int, int] = {}  # how far ahead of a token's start its merges can depend
        for rank, (left, right, merged) in enumerate(pairs):
            if merged in first:
                raise ValueError(f"two merges make token {merged}; ranks then give no order in time")
            self.ranks[left, right] = rank, merged
            length[merged] = length.get(left, 1) + length.get(right, 1)
            first[merged] = left
            part, beyond = right, reach.get(right, 0)
            while part in first:
                part = first[part]
                beyond = max(beyond, reach.get(part, 0))
            reach[left] = max(reach.get(left, 0), length.get(left, 1) + beyond)
            self.lookahead = max(self.lookahead, reach[left])
        self.length = length

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none applies."""
        tokens, none = list(tokens), (len(self.ranks), 0)
        ranks = [self.ranks.get(pair, none) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (best := min(ranks))[0] < none[0]:
            at = ranks.index(best)
            tokens[at : at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get((tokens[at - 1], tokens[at]), none)
            if at < len(ranks):
                ranks[at] = self.ranks.get((tokens[at], tokens[at + 1]), none)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of a sequence of symbols, each given out once nothing can change it."""
        window: list[int] = []
        full = 2 * self.lookahead + 64
        for symbol in symbols:
            if len(window) == full:
                end = 0
                for token in self.merge(window):
                    if end + self.length.get(token, 1) > full - self.lookahead:
                        break
                    end += self.length.get(token, 1)
                    yield token
                del window[:end]
            window.append(symbol)
        yield from self.merge(window)


class BpeCodec:
    """Encoder and decoder of a byte-level BPE vocabulary in the `tokenizers` JSON format."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = dict(model["vocab"])
        self.suffix = model.get("end_of_word_suffix") or ""
        parts = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges((ids[a], ids[b], ids[a + b]) for a, b in parts)
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + self.suffix] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )

        steps = (spec.get("normalizer") or {}).get("normalizers", [spec.get("normalizer") or {}])
        self.normal = [s["type"] for s in steps if s]
        if unknown := set(self.normal) - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"normalizers {unknown} are not supported")
        cut = spec["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.drops_space = cut is not None
        self.words = regex.compile(cut or BYTE_LEVEL_WORDS)

        tokens = {i: t for t, i in (ids | self.special).items()}
        if spec.get("decoder"):
            byte = {c: bytes([b]) for b, c in enumerate(characters)}
            self.bytes = {i: b"".join(byte.get(c, c.encode()) for c in t) for i, t in tokens.items()}
            self.between = b""
        else:  # a vocabulary without a decoder writes its tokens with spaces between them
            self.bytes = {i: t.encode() for i, t in tokens.items()}
            self.between = b" "

    def encode(self, text: str) -> Iterator[int]:
        for part in self.special_split.split(text) if self.special else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            for word in self.words.findall(self._normalised(part)):
                yield from self.merges.stream(self._symbols(word))

    def encode_pieces(self, pieces: list[str]) -> Iterator[np.ndarray]:
        return (np.fromiter(self.encode(p), np.uint32) for p in pieces)

    def _normalised(self, text: str) -> str:
        # Runs of white space need no replacing: they are cut at or dropped either way.
        if "NFC" in self.normal:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.normal:  # character by character: a last sigma is like any other
            text = text.replace("Σ", "σ").lower()
        return text

    def _symbols(self, word: str) -> Iterator[int]:
        data = word.encode()
        yield from map(self.inner.__getitem__, data[:-1])
        yield self.last[data[-1]]

    def decoder(self) -> TextDecoder:
        return TextDecoder(self)


class TextDecoder:
    """Turns ids into text a stretch at a time; a character may span several calls."""

    def __init__(self, codec: BpeCodec):
        self.bytes = codec.bytes
        self.between = codec.between
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        data = self.between.join(map(self.bytes.__getitem__, ids))
        if data:
            data = self.between + data if self.begun else data
            self.begun = True
        return self.state.decode(data, final)


@lru_cache(maxsize=2)
def bpe_codec(vocabulary: str) -> tuple[BpeCodec, PieceEncoder]:
    codec = BpeCodec(vocabulary)
    return codec, PieceEncoder(codec.encode_pieces, codec.drops_space)


def bpe_encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id and ids of every row of `docs` (doc_id, text).

    `ids` holds the token ids as little-endian unsigned 32-bit integers, ready for token files.
    Texts of special tokens inside a text become those tokens. A null text has no ids, like an
    empty one; repeated rows keep a row each and other columns are ignored.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = bpe_codec(vocabulary)
        for part in slices(batches):
            ids = encoder.ids(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def bpe_decode(encoded: DataFrame, vocabulary_file: str, stretch: int = 1 << 16) -> DataFrame:
    """`encoded` with its column `ids` replaced by the decoded `text`; other columns stay.

    Ids are decoded a stretch at a time. Null ids give an empty text. An input column named
    `text` gives way to the decoded one.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    others = [f for f in encoded.schema.fields if f.name not in ("ids", "text")]
    names = [f.name for f in others]

    def text(codec: BpeCodec, ids: bytes | None) -> str:
        numbers, decoder = np.frombuffer(ids or b"", "<u4"), codec.decoder()
        parts = [
            decoder.feed(numbers[at : at + stretch].tolist()) for at in range(0, len(numbers), stretch)
        ]
        return "".join([*parts, decoder.feed([], final=True)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = bpe_codec(vocabulary)
        for part in slices(batches, "ids"):
            texts = [text(codec, ids) for ids in part.column("ids").to_pylist()]
            kept = [part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*names, "text"])

    schema = T.StructType([*others, T.StructField("text", T.StringType())])
    return encoded.select(*names, "ids").mapInArrow(decode, schema)


def bpe_round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the decoded text.

    Equal digests of two runs or vocabulary files mean equal token files and texts.
    """
    encoded = bpe_encode(docs, vocabulary_file).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe_decode(encoded, vocabulary_file)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bpe_round_trip(read_texts(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))

"""Encode texts piece by piece, with a memo of the pieces seen.

A text may be cut before every run of white space that follows other characters: neither the
normaliser nor the pre-tokeniser of the supported vocabularies joins characters across such
a place, so the pieces' ids in order are the text's ids. Corpora repeat their pieces, so most
of them come from a memo of bounded size and only new ones are encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: White space and the word after it.
PIECE = re.compile(r"\s*\S+|\s+")
#: White space to Python, but not to the vocabularies' patterns: texts with them stay whole.
UNSAFE = "\x1c\x1d\x1e\x1f"
MEMO_PIECES = 1_200_000
LONGEST_KEPT = 64
TOGETHER = 4096
#: Ends each piece where many are encoded as one text.
MARK = "\x01"


class PieceEncoder:
    """ids(texts) gives each text's ids as little-endian uint32 bytes; counts(texts) their number.

    `encode` gives the ids of each piece in a list. With `drops_space` white space has no ids,
    so the pieces are the words alone. Use one encoder for ids and another for counts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[np.ndarray]], drops_space: bool):
        self.encode = encode
        self.drops_space = drops_space
        self.memo: dict[str, bytes | int] = {}
        self.long: list[str] = []  # pieces to forget after the texts at hand

    def ids(self, texts: list[str | None]) -> list[bytes]:
        known = self._known(texts, np.ndarray.tobytes)
        return [b"".join(map(self.memo.__getitem__, pieces)) for pieces in known]

    def counts(self, texts: list[str | None]) -> list[int]:
        known = self._known(texts, len)
        return [sum(map(self.memo.__getitem__, pieces)) for pieces in known]

    def _pieces(self, text: str | None) -> list[str]:
        if not text:
            return []
        if any(c in text for c in UNSAFE):
            return [text]
        return text.split() if self.drops_space else PIECE.findall(text)

    def _known(self, texts: list[str | None], value: Callable) -> list[list[str]]:
        """The texts' pieces, after every one of them has its value in the memo."""
        for piece in self.long:
            del self.memo[piece]
        self.long = []
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        pieces = [self._pieces(t) for t in texts]
        found: set[str] = set()
        for p in pieces:
            found.update(p)
        new = [p for p in found if p not in self.memo]
        for piece, ids in zip(new, self.encode(new), strict=True):
            self.memo[piece] = value(ids)
        self.long = [p for p in new if len(p) > LONGEST_KEPT]
        return pieces


def mark_id(tokenizer: Tokenizer) -> int | None:
    """The id of MARK if it is one wherever it stands and changes none beside it, else None."""
    ids = tokenizer.encode(MARK, add_special_tokens=False).ids
    if len(ids) != 1 or tokenizer.decode(ids, skip_special_tokens=False) != MARK:
        return None
    if not isinstance(tokenizer.model, BPE) or tokenizer.model.ignore_merges:
        return None
    own = tokenizer.id_to_token(ids[0])
    return ids[0] if sum(own in token for token in tokenizer.get_vocab()) == 1 else None


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str, purpose: str) -> PieceEncoder:
    """The `tokenizers` library's encoder, one per Python worker and purpose ('ids', 'counts')."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    mark = mark_id(tokenizer)

    def joins(piece: str) -> bool:
        return mark is not None and piece[0].isspace() and not piece[-1].isspace() and MARK not in piece

    def encode(pieces: list[str]) -> Iterator[np.ndarray]:
        for start in range(0, len(pieces), TOGETHER):
            group = pieces[start : start + TOGETHER]
            joined = [joins(p) for p in group]
            text = MARK.join(compress(group, joined))
            whole, *single = tokenizer.encode_batch_fast(
                [text, *(p for p, j in zip(group, joined, strict=True) if not j)], add_special_tokens=False
            )
            ids = np.array(whole.ids, np.uint32)
            ends = [*np.flatnonzero(ids == mark).tolist(), len(ids)]
            parts = (ids[a:b] for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False))
            alone = (np.array(found.ids, np.uint32) for found in single)
            yield from (next(parts if j else alone) for j in joined)

    return PieceEncoder(encode, drops_space=not tokenizer.encode(" \n ", add_special_tokens=False).ids)

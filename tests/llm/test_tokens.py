"""Token counts, byte-pair encoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from binwatch.llm.bpe import Merges, bpe_codec, bpe_round_trip
from binwatch.llm.packing import fullest, pack, pack_documents, plan_sequences
from binwatch.llm.piece_encoder import library_encoder, mark_id
from binwatch.llm.token_counts import token_counts

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(odd_docs, no_docs, odd_texts, vocabularies, name):
    path = os.path.join(vocabularies, name)
    library = Tokenizer.from_file(path)
    got = sorted(map(tuple, token_counts(odd_docs, path, limit=100).collect()))
    expected = []
    for doc_id, text in odd_texts:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 100))
    assert got == sorted(expected)
    assert token_counts(no_docs, path).count() == 0


def test_round_trip_equals_the_library(odd_docs, no_docs, odd_texts, vocabularies):
    path = os.path.join(vocabularies, FILES[0])
    library = Tokenizer.from_file(path)
    got = sorted(map(tuple, bpe_round_trip(odd_docs, path).collect()))
    expected = []
    for doc_id, text in odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        packed = np.array(ids, "<u4").tobytes()
        expected.append(
            (doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        )
    assert got == sorted(expected)
    assert bpe_round_trip(no_docs, path).count() == 0


@pytest.mark.parametrize("name", FILES)
def test_long_words_stream_to_the_same_ids(vocabularies, name):
    """Words far longer than the lookahead, decoded a few ids at a time."""
    text = open(os.path.join(vocabularies, name), encoding="utf-8").read()
    library, (codec, _) = Tokenizer.from_str(text), bpe_codec(text)
    dice = random.Random(1)
    for letters in ("a", "ab", "aeinrst", "the"):
        word = "".join(dice.choice(letters) for _ in range(6 * codec.merges.lookahead))
        ids = list(codec.encode(word))
        assert ids == library.encode(word, add_special_tokens=False).ids
        decoder = codec.decoder()
        parts = [decoder.feed(ids[i : i + 3]) for i in range(0, len(ids), 3)]
        assert "".join(parts) + decoder.feed([], final=True) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_suffices_for_random_merges():
    dice = random.Random(4)
    for _ in range(60):
        tokens, pairs, made = {0: "a", 1: "b", 2: "c"}, [], {"a", "b", "c"}
        while len(pairs) < 12:
            left, right = dice.choice(list(tokens)), dice.choice(list(tokens))
            if tokens[left] + tokens[right] not in made and len(tokens[left] + tokens[right]) < 7:
                made.add(tokens[left] + tokens[right])
                pairs.append((left, right, len(tokens)))
                tokens[len(tokens)] = tokens[left] + tokens[right]
        merges = Merges(pairs)
        word = [dice.randrange(3) for _ in range(5 * merges.lookahead + 200)]
        assert list(merges.stream(word)) == merges.merge(word)


def test_fullest_combination_is_the_best_there_is():
    dice = random.Random(2)
    for _ in range(200):
        counts = np.zeros(31, np.int64)
        for _ in range(dice.randint(0, 6)):
            counts[dice.randint(1, 30)] += dice.randint(1, 3)
        room = dice.randint(1, 30)
        sums = {0}
        for length in np.repeat(np.arange(31), counts).tolist():
            sums |= {s + length for s in sums if s + length <= room}
        taken = fullest(counts, room)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(sums)


def test_pieces_fill_sequences_without_gaps(odd_docs, no_docs, odd_texts, vocabularies):
    path = os.path.join(vocabularies, FILES[1])
    library, capacity = Tokenizer.from_file(path), 256
    rows = pack_documents(odd_docs, path, capacity).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1
    expected = []
    for doc_id, text in odd_texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert pack_documents(no_docs, path).count() == 0


def test_equal_lengths_over_many_partitions(spark):
    pieces = spark.range(1000).selectExpr("id", "case when id % 3 = 0 then 40L else 30L end as length").repartition(7)
    rows = pack(pieces, 100).collect()
    places = {(r.sequence_id, r.offset) for r in rows}
    assert len(places) == len(rows) == 1000
    assert len({r.sequence_id for r in rows}) == plan_size({40: 334, 30: 666}, 100)


def plan_size(histogram: dict[int, int], capacity: int) -> int:
    """334 forties and 666 thirties fill 333 sequences of 100, and one forty is left."""
    slots = plan_sequences(histogram, capacity)
    assert int(slots.sequence.max()) == 333
    return 334


def test_pieces_encoded_together_keep_their_ids(vocabularies):
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, pick = Tokenizer.from_str(vocabulary), random.Random(3)
    assert mark_id(tokenizer) is not None
    # Made-up texts of what could run into a neighbour: quotes, white space, marks and special strings.
    parts = ["'s", " ", "  ", "\n", "\x01", ".", "a", "Foo", "12", "\xa0", "\x1c", "é", "<|endoftext|>", "!?"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
    assert library_encoder(vocabulary, "ids").ids(texts) == expected

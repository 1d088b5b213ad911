"""Tokenize batches of texts into flat arrays and hash their n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.batches import offsets_to_row_indices, pack, unpack

SPACE = ord(" ")
# Byte translation tables that lowercase ASCII letters and map word delimiters to a space.
WHITESPACE_TRANSLATION = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()
# The two multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, where text ``t`` has the words ``vocabulary[ids[bounds[t]:bounds[t + 1]]]``.

    ``data`` holds the bytes of all texts; ``edges`` and ``starts`` are the byte offsets of texts and words in it.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word shingle ending at each word."""
        return next(
            islice(
                ngram_hashes(self.vocabulary_hashes()[self.ids], self.bounds),
                size - 1,
                None,
            )
        )

    def sketches(self, shingle_size: int, num_hashes: int) -> np.ndarray:
        """Return ``num_hashes`` MinHash values per text over ``shingle_size``-word shingles, or zeros if it has no words."""
        shingles = self.shingles(shingle_size)
        has_words = np.diff(self.bounds) > 0
        sketches = np.zeros((len(has_words), num_hashes), np.uint64)
        for i in range(num_hashes):
            sketches[has_words, i] = np.minimum.reduceat(
                shingles, self.bounds[:-1][has_words]
            )
            shingles = shingles * HASH_MULTIPLIERS[0]
        return sketches.view(np.int64)

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and term frequency of each text's distinct words, ordered by text."""
        pairs, counts = np.unique(
            offsets_to_row_indices(self.bounds) << 32 | self.ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``first`` through ``last`` to start and end character offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.edges[np.searchsorted(self.bounds, first, "right") - 1]
        ends = (
            self.starts[last]
            + pc.binary_length(self.vocabulary).to_numpy()[self.ids[last]]
        )
        text_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, self.starts[first], ends)
        )
        return starts - text_starts, ends - text_starts


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    return _tokenize(texts, WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        PUNCTUATION_TRANSLATION,
    )


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n = 1, 2, ... Texts are left-padded with zeros."""
    hashes = word_hashes
    text_starts = offsets[offsets < len(word_hashes)]
    while True:
        yield hashes
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = 0
        hashes = hashes * HASH_MULTIPLIERS[0] + word_hashes
        hashes ^= hashes >> 31
        hashes *= HASH_MULTIPLIERS[1]


def _tokenize(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    raw, offsets = unpack(texts)
    data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = pack(
        data[in_word], np.append(0, np.cumsum(inclusive_ends - starts + 1))
    ).view(pa.string())
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        data,
        offsets,
        starts,
    )

"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of
that pair's text. Merges therefore do not need to be replayed: the encoder picks the longest token
compatible with the previous one and backtracks if there is none. Dead-end positions are never
revisited, so the running time is linear in the length of the text.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023); van Antwerpen and Neubeck, "So many
tokens, so little time" (2024).
"""

import json
import math
import re
import struct
from collections.abc import Callable, Hashable
from functools import partial
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.files import HadoopFiles
from tillworks.llm.batches import (
    chunked_arrow_udf,
    lengths_to_offsets,
    to_list_array,
    pack,
    concat_ranges,
    to_struct_array,
    unpack,
)
from tillworks.llm.columns import sanitize_text

# Byte-level pre-tokenization pattern. Tokens never cross the boundaries of the resulting pieces.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits added after Unicode 16.0, which the tokenizers library treats as symbols.
NEWER_UNICODE_CHARACTERS = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# A cheap range check rules out most characters before the full character class is tested.
NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-՗](?<=[{NEWER_UNICODE_CHARACTERS}])")
# Tokenizer files map these bytes to the same code points, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Bounds the broadcast size, since the lookup tables are no larger than the tokenizer file.
MAX_FILE_CHARACTERS = 64 * 2**20
MEMO_BYTES, ENTRY_BYTES = 48 * 2**20, 128
ENCODED_SCHEMA = "token_ids array<int>, token_bytes binary"


def encode(
    documents_df: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``token_bytes`` (the IDs as little-endian 32-bit integers).

    ``tokenizer_path`` points to a byte-level BPE model in the JSON format of the ``tokenizers`` library.
    Added tokens are recognised in the text but never inserted, and no truncation or padding is applied.
    Null or empty text produces no tokens. If ``decoded`` is true, the IDs are also decoded into a column
    of that name. All rows are preserved, including duplicates; new columns overwrite any of the same name.
    """
    encode_chunk = partial(
        _encode,
        tables=_broadcast_tables(documents_df.sparkSession, tokenizer_path),
        decoded=decoded,
    )
    encoded_col = chunked_arrow_udf(
        encode_chunk, ENCODED_SCHEMA + ", decoded string" * decoded
    )(sanitize_text())
    output_cols = ["token_ids", "token_bytes", *["decoded"] * decoded]
    return documents_df.withColumn("token_ids", encoded_col).withColumns(
        {name: F.col("token_ids")[name] for name in output_cols}
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column.

    Null and unknown IDs are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    tables = _broadcast_tables(encoded_df.sparkSession, tokenizer_path)
    decode_udf = chunked_arrow_udf(lambda ids: _decode(ids, tables.value), "string")
    return encoded_df.withColumn(
        "decoded",
        decode_udf(F.coalesce(F.col("token_ids").cast("array<int>"), F.array())),
    )


class _BoundedCache(dict):
    """Memoization cache that is cleared when its estimated size exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute, self._bytes = compute, 0

    def __missing__(self, key: Hashable) -> Any:
        if self._bytes > MEMO_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += ENTRY_BYTES + 3 * len(key)
        value = self[key] = self._compute(key)
        return value


class Encoder:
    """Backtracking BPE encoder built from the lookup tables returned by ``parse_tokenizer``."""

    def __init__(self, tables: dict[str, Any]):
        vocab_bytes = tables["spellings"]
        self._added = tables["added"]
        self._merge_ranks = {
            (left, right): rank
            for rank, (_, left, right) in enumerate(tables["merges"])
        }
        # Map each token to (merge rank, left, right). Tokens that BPE can never produce are excluded.
        self._origins = {token: (-1, None, None) for token in tables["bytes"]}
        for rank, (token, left, right) in enumerate(tables["merges"]):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart((left, right), rank)
            ):
                self._origins[token] = (rank, left, right)
        bytes_to_id = {vocab_bytes[token]: token for token in self._origins}
        self._lengths = list(map(len, vocab_bytes))
        self._shorter = [None] * len(vocab_bytes)
        # The longest match ending at a byte of the reversed text is the longest token starting there in the original.
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, token in bytes_to_id.items():
            self._backwards.add_word(token_bytes[::-1].decode("latin-1"), token)
            prefixes = (
                token_bytes[:length] for length in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (bytes_to_id[prefix] for prefix in prefixes if prefix in bytes_to_id),
                None,
            )
        self._backwards.make_automaton()
        self._compatible, self._encoded = _BoundedCache(
            self._stay_apart
        ), _BoundedCache(self._encode_piece)
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._sections = regex.compile(f"({added_token_pattern or '(?!)'})").split

    def encode(self, text: str) -> bytes:
        """Encode text as token IDs packed into little-endian 32-bit integers."""
        parts = []
        for index, section in enumerate(self._sections(text)):
            if index % 2:
                parts.append(struct.pack("<I", self._added[section]))
            else:
                parts += map(self._encoded.__getitem__, self._pieces(section))
        return b"".join(parts)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not NEWER_UNICODE_PATTERN.search(text):
            return self._piece.findall(text, concurrent=False)
        return [
            text[m.start() : m.end()]
            for m in self._piece.finditer(NEWER_UNICODE_PATTERN.sub("#", text))
        ]

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one pre-tokenized piece. Positions are reversed: 0 is the last byte and -1 is past the end."""
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        longest_match = {}
        for position, token in self._backwards.iter(reversed_piece):
            # The automaton yields the matches at each position from longest to shortest.
            if position not in longest_match:
                longest_match[position] = token
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._compatible
        tokens = []
        dead_ends = set()
        position = len(reversed_piece) - 1
        token = longest_match[position]
        while position >= 0:
            next_position = position - lengths[token]
            if next_position not in dead_ends and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                position = next_position
                token = longest_match.get(next_position)
            elif (token := longest_prefix[token]) is None:
                dead_ends.add(position)
                token = tokens.pop()
                position += lengths[token]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Return whether BPE builds both tokens with no merge ranked before ``rank_limit`` crossing their boundary.

        Undoes the tokens' merges in reverse order. When two merges have equal rank, BPE applies the left one.
        """
        left, right = pair
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def parse_tokenizer(tokenizer_json: str) -> dict[str, Any]:
    """Parse tokenizer JSON into lookup tables. Raise ValueError for unsupported options that affect token IDs.

    The tables are ``spellings`` (token bytes by ID, also concatenated as ``text`` with ``offsets``), ``bytes``
    (single-byte token IDs), ``merges`` as (token, left, right) tuples, and ``added`` (added token IDs by content).
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
    vocab = model["vocab"]
    id_to_bytes = {
        token: name.translate(byte_decoder).encode("latin-1", "replace")
        for name, token in vocab.items()
    }
    id_to_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    vocab_bytes = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "spellings": vocab_bytes,
        "text": np.frombuffer(b"".join(vocab_bytes), np.uint8),
        "offsets": lengths_to_offsets([*map(len, vocab_bytes), 0]),
        "bytes": [
            vocab[chr(code_point)] for code_point in (*PRINTABLE_BYTES, *byte_decoder)
        ],
        "merges": [
            (vocab[left + right], vocab[left], vocab[right])
            for left, right in merge_pairs
        ],
        "added": {token["content"]: token["id"] for token in added_tokens},
    }


def _broadcast_tables(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    tokenizer_json = HadoopFiles(spark).read(tokenizer_path)
    if len(tokenizer_json) > MAX_FILE_CHARACTERS:
        raise ValueError(f"The tokenizer {tokenizer_path} is too large to broadcast.")
    return spark.sparkContext.broadcast(parse_tokenizer(tokenizer_json))


def _encode(texts: pa.Array, tables: Broadcast, decoded: bool) -> pa.Array:
    # Workers retain broadcast values between tasks, so an encoder stored there is reused along with its caches.
    if "encoder" not in tables.value:
        tables.value["encoder"] = Encoder(tables.value)
    packed = pa.array(
        map(tables.value["encoder"].encode, texts.to_pylist()), pa.binary()
    )
    ids = to_list_array(*unpack(packed, np.dtype("<i4")))
    return to_struct_array(
        token_ids=ids,
        token_bytes=packed,
        **({"decoded": _decode(ids, tables.value)} if decoded else {}),
    )


def _decode(token_ids: pa.ListArray, tables: dict[str, Any]) -> pa.Array:
    vocab_offsets = tables["offsets"]
    unknown_id = len(tables["spellings"])
    flat_ids = np.minimum(
        token_ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
    )
    lengths = np.diff(vocab_offsets)[flat_ids]
    row_offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(token_ids.value_lengths().to_numpy())
    ]
    texts = pack(
        tables["text"][concat_ranges(vocab_offsets[flat_ids], lengths)], row_offsets
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )

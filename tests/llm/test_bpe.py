import json
import os
import struct
import sys
import unicodedata
from pathlib import Path

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns
from tillworks.llm.bpe import Encoder, decode, encode, parse_tokenizer
from tillworks.llm.queries import TOKENIZER_FILE

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'LL",
    "a",
    "aa",
    "the",
    "ing",
    "0",
    "00",
    ".",
    "=",
    "é",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(parse_tokenizer(path.read_text()))


def encode_to_bytes(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_encoding_matches_reference_tokenizer(encoder, library, text):
    assert encoder.encode(text) == encode_to_bytes(library, text)


def test_pretokenization_of_new_unicode_alphanumerics_matches_reference(
    encoder, library
):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) == "Cn"
    )
    # Pre-tokenization groups an apostrophe with a preceding symbol, but not with a letter or digit.
    text = " ".join(f"{char}'s" for char in regex.findall(r"[\p{L}\p{N}]", unassigned))
    assert encoder.encode(text) == encode_to_bytes(library, text)


def test_token_unreachable_by_merges_is_not_emitted(path):
    config = json.loads(path.read_text())
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["abc", "ab", "bc", *base_tokens])
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config_json = json.dumps(config)
    assert Encoder(parse_tokenizer(config_json)).encode("abc ab") == encode_to_bytes(
        Tokenizer.from_str(config_json), "abc ab"
    )


def test_edge_case_rows_round_trip(spark, path, library):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    rows = decode(encode(docs, str(path)), str(path)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.token_bytes, row.decoded, row.key) == (
            encode_to_bytes(library, row.text or ""),
            row.text or "",
            "extra",
        )


def test_decode_tolerates_invalid_token_ids(spark, path, library):
    partial_char_ids = library.encode("漢", add_special_tokens=False).ids[:1]
    id_lists = [None, [], [64, None, -1, 10**9, 65], partial_char_ids]
    decoded_df = decode(
        spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>"),
        str(path),
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        library.decode(partial_char_ids),
    ]


def test_empty_input_and_unsupported_tokenizer(spark, path):
    assert encode(table(spark, []), str(path), decoded=True).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        parse_tokenizer(path.with_name("word_bpe_49k.json").read_text())

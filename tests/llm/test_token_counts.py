"""Compiled token counts against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from chainlens.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as f:
        return TokenCounter(f.read())


def by_library(texts):
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_random_strings_of_awkward_pieces(counter):
    rng = random.Random(3)
    bits = ["'", "'s", "'re", "'r", "'ve", "'v", "'ll", "'l", "'", " ", "  ", "\n", "\t", " ", "　", "a", "re", "É", "e",
            "12", "²", "!", "...", "日本", "🙂", "́", "<|endoftext|>", "<|endof", "\r\n", "S", "'S", "don't", "_", "\x1c", "\x00"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(4000)]
    assert list(counter.count(texts)) == by_library(texts)


def test_every_character_between_letters_digits_and_signs(counter):
    """The tables of the tokenizer may be newer than Python's; planes that hold no characters are left out."""
    codes = [c for c in (*range(0x34000), *range(0xE0000, 0xE0200), 0x10FFFF) if not 0xD800 <= c < 0xE000]
    texts = [f"a{chr(c)}b1{chr(c)}2!{chr(c)}? {chr(c)}" for c in codes]
    wrong = [hex(c) for c, got, want in zip(codes, counter.count(texts), by_library(texts)) if got != want]
    assert not wrong


def test_long_text_over_many_chunks(counter):
    rng = random.Random(4)
    text = "".join(rng.choices(["the ", "we're", "  \n", "x'll ", "9", "--", "über"], k=300_000))
    assert list(counter.count([text, "", "'" * 2000, " " * 2000])) == by_library([text, "", "'" * 2000, " " * 2000])


def test_query_columns_and_odd_rows(spark):
    rows = [(1, "a b", 5), (None, None, 5), (1, "a b", 5), (2, "", None), (3, "word " * 600, 1)]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long"), PATH)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, 3, 2, False), (None, 0, 0, False), (1, 3, 2, False), (2, 0, 0, False), (3, 3000, 601, True)], key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []

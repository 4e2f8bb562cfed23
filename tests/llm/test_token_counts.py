"""Tests for array-based BPE token counting, checked against the ``tokenizers`` library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pannier.llm.reports import TOKENIZER_FILE, report_token_counts
from pannier.llm.token_counts import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t 　\x1c\x85'a1.é-",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_token_counts_match_reference_tokenizer(vocabulary, library_count, texts):
    counts = vocabulary.count_texts(pa.array(texts, pa.string())).to_pylist()
    assert counts == list(map(library_count, texts))


def test_long_pre_tokens_are_merged_without_splitting(vocabulary, library_count):
    rng = random.Random(0)
    alphabets = [
        string.ascii_lowercase,
        "ACGT",
        string.digits,
        "=",
        " ",
        "\n",
        "中文字",
    ]
    texts = ["".join(rng.choices(alphabet, k=30_001)) for alphabet in alphabets]
    assert vocabulary.count_texts(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(f"{tokenizer_dir}/word_bpe_49k.json")

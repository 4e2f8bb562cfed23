"""Count byte-level BPE tokens with vectorized, rank-ordered merges.

The pre-tokens of a block's distinct words are concatenated into one array of token ids. In each
iteration, every pre-token applies its lowest-ranked merge, and those with no merges left are
removed from the array. The final length of a pre-token is its token count. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from pannier.llm.blocks import (
    ARROW_BATCH_BYTES,
    map_blocks_to_column,
    lengths_to_offsets,
)
from pannier.llm.columns import null_to_empty
from pannier.llm.words import byte_class, unflatten_bytes, flatten_bytes

#: Number of a block's distinct words to tokenize at a time.
WORDS_PER_BATCH = 20_000

NO_MERGE = np.iinfo(np.int32).max
VISIBLE_ASCII = byte_class(rb"[!-~]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of each full text.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be readable on the machine
    submitting the job. Counts match that library's output without BOS or EOS tokens; a special
    token appearing in the text counts as one token. Null and empty texts have 0 tokens, and invalid
    UTF-8 bytes are treated as U+FFFD. Rows are counted independently, including duplicates, and
    empty input returns an empty result.
    """
    count_fn = Vocabulary.load(tokenizer_path).count_texts
    text = make_valid_utf8(null_to_empty(text_col))
    # Use larger blocks than the default, since a word is tokenized once per block it appears in.
    return docs.withColumn(
        "n_tokens",
        map_blocks_to_column(count_fn, "long", text, block_bytes=ARROW_BATCH_BYTES),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Merge tables for a byte-level BPE tokenizer, which encodes each byte as one character.

    Attributes:
        symbol_of_letter: Token id of each byte-level character, indexed by code point.
        joinable: For each character pair, whether any merge joins a token ending in the first
            character to a token starting with the second.
        pairs: The two token ids of each merge, packed into one integer and ordered by rank.
        merged: Token id produced by each merge.
        specials: Regex matching special tokens, which always count as a single token.
    """

    symbol_of_letter: np.ndarray
    joinable: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    specials: re.Pattern

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file, rejecting configurations that would give incorrect counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError(f"{path} ranks a merge before the one that makes its part")

        n_code_points = max(map(ord, ByteLevel.alphabet())) + 1
        joinable = np.zeros((n_code_points, n_code_points), bool)
        for left, right in merges:
            joinable[ord(left[-1]), ord(right[0])] = True
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        return cls(
            np.array(
                [
                    token_ids.get(chr(code_point), -1)
                    for code_point in range(n_code_points)
                ]
            ),
            joinable,
            pd.Index(
                [token_ids[left] << 32 | token_ids[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([token_ids[left + right] for left, right in merges], np.int64),
            re.compile("|".join(map(re.escape, reversed(special_tokens))) or "(?!)"),
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        data, text_offsets = flatten_bytes(texts)
        # A space after a visible character always starts a pre-token, so it is safe to split into
        # words there and tokenize only the distinct ones.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & VISIBLE_ASCII[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string())
        counts = np.zeros(len(distinct_words), np.int64)
        for start in range(0, len(distinct_words), WORDS_PER_BATCH):
            batch_slice = slice(start, start + WORDS_PER_BATCH)
            counts[batch_slice] = self._count_words(
                distinct_words[batch_slice].to_pylist()
            )
        token_offsets = lengths_to_offsets(counts[words.indices.to_numpy()])
        return pa.array(
            np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        # Use the library's pre-tokenizer, since regex engines disagree on newer Unicode letters.
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens = []
        word_offsets = [0]
        special_counts = []
        for word in words:
            segments = self.specials.split(word)
            pre_tokens += [
                pre_token
                for segment in segments
                for pre_token, _ in pre_tokenize(segment)
            ]
            word_offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)

        chars = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        char_offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        # Split at boundaries that no merge can cross, to save iterations on very long pre-tokens.
        is_start = ~self.joinable[np.roll(chars, 1), chars]
        is_start[char_offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(chars))
        token_offsets = lengths_to_offsets(
            self.count_survivors(self.symbol_of_letter[chars], lengths)
        )
        return (
            np.diff(token_offsets[np.searchsorted(starts, char_offsets[word_offsets])])
            + special_counts
        )

    def count_survivors(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated, non-empty sequences and return their final lengths."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(token_counts[active])
            ranks = self.pairs.get_indexer(token_ids << 32 | np.roll(token_ids, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, np.diff(offsets))
            keep_mask = target_ranks != NO_MERGE
            merge_starts = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )

            token_ids = token_ids.copy()
            token_ids[merge_starts] = self.merged[ranks[merge_starts]]
            keep_mask[merge_starts + 1] = False
            token_counts[active] -= np.diff(np.searchsorted(merge_starts, offsets))
            token_ids = token_ids[keep_mask]
            active = active[min_ranks != NO_MERGE]
        return token_counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``aaa`` merges only its first pair."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config["added_tokens"]
        )
    )

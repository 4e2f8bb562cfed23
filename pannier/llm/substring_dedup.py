"""Substring deduplication with Aho-Corasick automata.

``find_recurring_phrases`` identifies repeated passages and assigns them to the documents that may
contain them. Each block of documents is then processed as an independent shard: its phrases are
compiled into word-level automata, which scan its documents for every exact match. No task needs
the phrases of the whole corpus, so the work scales linearly with the amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pannier.llm.blocks import map_blocks_to_column, to_struct_array
from pannier.llm.columns import pack_row, unpack_row, encode_utf8
from pannier.llm.recurring_phrases import (
    DOCUMENT_KEY,
    ORIGIN_KEY,
    find_recurring_phrases,
)
from pannier.llm.words import SPANS_TYPE, Words, covered

WINDOW_WORDS = 20
MAX_ID = 2**63 - 1

#: Number of encoded phrase characters after which a new automaton is started.
MAX_AUTOMATON_CHARS = 1_000_000

MATCHES_PER_BATCH = 500_000
BITS_PER_CHAR = 6


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by integer id,
    then start position, and the first is kept. All matching is done against the original input.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (as word positions) and ``kept_text``, which
    preserves the whitespace of the remaining text.

    Null texts have no words and stay null, and texts shorter than ``window`` words are unchanged.
    Null ids sort last. Different texts with the same id are ordered by hash, while rows with the
    same id and text count as one document and get the same result. Empty input returns an empty
    result. ``docs`` is read four times.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    doc_id = coalesce(col(id_col).cast("long"), lit(MAX_ID))
    packed = pack_row(docs, id=doc_id, tie=F.hash(text_col))
    # Read the text from the packed row on demand; a separate column would shuffle it twice.
    text = encode_utf8(col("row")[text_col])
    phrases = find_recurring_phrases(
        packed.select(*DOCUMENT_KEY, text.alias("text")), window
    )
    result = map_blocks_to_column(
        _remove_occurrences,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, cut binary",
        text,
        *map(col, [*DOCUMENT_KEY, "phrases"]),
    )
    # The phrases grow in proportion to the corpus, so force a sort-merge join over a broadcast.
    joined = packed.join(phrases.hint("merge"), DOCUMENT_KEY, "left")
    return unpack_row(
        joined.select("row", result.alias("result")),
        **{
            name: col("result")[name]
            for name in ("n_words", "n_removed", "removed_spans")
        },
        kept_text=coalesce(col("result.cut").cast("string"), col("row")[text_col]),
    )


def _remove_occurrences(
    texts: pa.Array, ids: pa.Array, ties: pa.Array, phrase_lists: pa.ListArray
) -> pa.StructArray:
    """Search a shard for all its phrases and remove matches that come after the phrase's origin."""
    origin_key = [*ORIGIN_KEY, "start"]
    phrases = pa.RecordBatch.from_struct_array(phrase_lists.flatten())
    phrases = phrases.sort_by([(name, "ascending") for name in origin_key])
    _, first_indices = np.unique(
        phrases["words"].dictionary_encode().indices, return_index=True
    )
    phrases = phrases.take(first_indices)

    words = Words.split(texts)
    phrase_words = Words.split(phrases["words"])
    is_removed = np.zeros(len(words), bool)
    for start, phrase_idx in _find_occurrences(words, phrase_words):
        doc_idx = words.owner[start]
        match_location = [
            ids.to_numpy()[doc_idx],
            ties.to_numpy()[doc_idx],
            words.position(start),
        ]
        origin_location = [phrases[name].to_numpy()[phrase_idx] for name in origin_key]
        is_later = np.zeros(len(start), bool)
        for match_value, origin_value in zip(
            reversed(match_location), reversed(origin_location)
        ):
            is_later = (match_value > origin_value) | (
                match_value == origin_value
            ) & is_later
        stop = start + phrase_words.per_text[phrase_idx]
        is_removed |= covered(start[is_later], stop[is_later], len(words))
    return to_struct_array(
        n_words=words.per_text,
        n_removed=words.count(is_removed),
        removed_spans=words.spans(is_removed),
        cut=words.without(is_removed),
    )


def _find_occurrences(
    words: Words, phrases: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start word indices and phrase indices for matches within a single text."""
    # Encode each word as its dictionary index, in a few characters of a small alphabet. This keeps
    # automaton depth independent of word length and bounds fan-out for any vocabulary size.
    encoded = pa.concat_arrays([words.values(), phrases.values()]).dictionary_encode()
    width = 1 + len(encoded.dictionary).bit_length() // BITS_PER_CHAR
    digits = encoded.indices.to_numpy()[:, None] >> BITS_PER_CHAR * np.arange(
        width, dtype=np.int32
    )
    chars = (digits % 2**BITS_PER_CHAR).astype(np.uint8)
    # Flag each word's first character so that matches cannot start mid-word.
    chars[:, 0] += 2**BITS_PER_CHAR
    search_text, patterns = (
        part.tobytes().decode() for part in np.split(chars, [len(words)])
    )

    for automaton in _build_automata(patterns, phrases.bounds * width):
        flat_matches = chain.from_iterable(automaton.iter(search_text))
        while len(
            batch := np.fromiter(islice(flat_matches, 2 * MATCHES_PER_BATCH), np.int64)
        ):
            last_word = batch[0::2] // width
            phrase_idx = batch[1::2]
            start = last_word + 1 - phrases.per_text[phrase_idx]
            is_same_doc = words.owner[start] == words.owner[last_word]
            yield start[is_same_doc], phrase_idx[is_same_doc]


def _build_automata(
    patterns: str, bounds: np.ndarray
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together match every phrase and report its index.

    Phrases that differ only in whitespace have the same encoding, and the first one is reported.
    """
    batch_ids = bounds[:-1] // MAX_AUTOMATON_CHARS
    for batch_id in np.unique(batch_ids):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_idx in reversed(np.flatnonzero(batch_ids == batch_id).tolist()):
            automaton.add_word(
                patterns[bounds[phrase_idx] : bounds[phrase_idx + 1]], phrase_idx
            )
        automaton.make_automaton()
        yield automaton

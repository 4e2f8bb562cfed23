"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are compiled into a generalised suffix automaton. Streaming a
document through it gives, for each word, the longest match with any item that ends at that word.
The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    try_divide,
    when,
)

from pannier.llm.blocks import map_blocks_to_column, to_struct_array
from pannier.llm.columns import pack_row, unpack_row, encode_utf8
from pannier.llm.suffix_automaton import ROOT, SuffixAutomaton
from pannier.llm.words import ASCII_LOWER, SPANS_TYPE, Words, byte_class, covered
from pannier.runtime.scratch import materialize

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05

#: Maximum number of benchmark words per automaton. Each word takes about 500 bytes of memory.
MAX_AUTOMATON_WORDS = 300_000

WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, cut binary"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    max_automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``items`` has ``item_id`` and ``text`` columns; an item shorter than ``window`` must match in
    full. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word positions), ``item_ids`` (sorted strings),
    ``clean_text`` (the text without the matched spans) and ``contaminated`` (whether matches cover
    at least ``max_coverage`` of the words).

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Duplicate item ids are listed once, and items with a null id are matched but not listed. Each
    document row is evaluated independently. If ``items`` is empty, all documents are clean; if
    ``docs`` is empty, so is the result. Items totalling more than ``max_automaton_words`` words
    take several passes over the corpus, with the same result.
    """
    annotated = _annotate_contamination(
        docs, items, text_col, window, max_coverage, max_automaton_words
    )
    output_cols = (
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        "clean_text",
        "contaminated",
    )
    return unpack_row(annotated, **{name: col(name) for name in output_cols})


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    length_col: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, adding no columns.

    See ``find_contamination``. When a text is modified, ``length_col`` is set to its new length in
    characters. Documents without matches are returned unchanged.
    """
    annotated = _annotate_contamination(
        docs, items, text_col, window, max_coverage, MAX_AUTOMATON_WORDS
    )
    cleaned = col("row").withField(text_col, col("clean_text"))
    if length_col:
        length = F.length("clean_text").cast(docs.schema[length_col].dataType)
        cleaned = cleaned.withField(length_col, length)
    row = when(col("n_hit") > 0, cleaned).otherwise(col("row"))
    return unpack_row(annotated.filter(~col("contaminated")).withColumn("row", row))


def _annotate_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str,
    window: int,
    max_coverage: float,
    max_automaton_words: int,
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    text = col("row")[text_col]
    annotated = pack_row(
        docs, hit_spans=array().cast(SPANS_TYPE), item_ids=array().cast("array<string>")
    )
    for batch_index, item_batch in enumerate(_batch_items(items, max_automaton_words)):
        if batch_index:
            annotated = materialize(annotated.select("row", "hit_spans", "item_ids"))
        search = BenchmarkIndex(item_batch, window).search
        matches = map_blocks_to_column(
            search,
            CONTAMINATION_SCHEMA,
            encode_utf8(text),
            col("hit_spans"),
            col("item_ids"),
        )
        annotated = annotated.select("row", matches.alias("found")).select(
            "row", "found.*"
        )
    n_hit = col("n_hit")
    return annotated.withColumns(
        {
            "clean_text": coalesce(col("cut").cast("string"), text),
            "contaminated": (n_hit > 0)
            & (try_divide(n_hit, "n_words") >= max_coverage),
        }
    )


def _batch_items(
    items: DataFrame, max_words: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one batch of items, each with up to ``max_words`` words or a single item."""
    n_words = regexp_count("text", lit(r"[0-9A-Za-z\x80-\x{10FFFF}]+"))
    rows = items.filter(n_words > 0).select(
        col("item_id").cast("string"), encode_utf8("text"), n_words
    )
    batch, remaining_words = [], max_words
    for item_id, text, word_count in rows.toLocalIterator():
        if batch and word_count > remaining_words:
            yield batch
            batch, remaining_words = [], max_words
        batch.append((item_id, bytes(text)))
        remaining_words -= word_count
    yield batch


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with their windows (n-grams) indexed by state.

    Attributes:
        windows: Maps a state and window length to the ids of the items that contain that window.
        nearest: For each state, the first state on its suffix-link chain with windows, or the root.
        shortest: For each state, the length of the shortest window on that chain.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        words = Words.split(
            pa.array([text for _, text in items], pa.binary()), WORD_BYTES
        )
        encoded = words.values(ASCII_LOWER).dictionary_encode()
        sequences = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)
        transitions = self.automaton.moves
        suffix_links = self.automaton.link
        max_lengths = self.automaton.longest

        self.windows: dict[int, dict[int, set]] = defaultdict(dict)
        for (item_id, _), sequence in zip(items, sequences):
            state, width = ROOT, min(window, len(sequence))
            for stop, token in enumerate(sequence, 1):
                state = transitions[state][token]
                while max_lengths[suffix_links[state]] >= width:
                    state = suffix_links[state]
                if stop >= width:
                    self.windows[state].setdefault(width, set()).add(item_id)

        self.nearest = [ROOT] * len(suffix_links)
        self.shortest = [math.inf] * len(suffix_links)
        for state in sorted(range(1, len(suffix_links)), key=max_lengths.__getitem__):
            widths = self.windows.get(state, ())
            self.nearest[state] = state if widths else self.nearest[suffix_links[state]]
            self.shortest[state] = min([self.shortest[suffix_links[state]], *widths])

    def search(
        self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.StructArray:
        """Find matches in a block of texts and merge them with spans and ids from earlier passes."""
        words = Words.split(texts, WORD_BYTES)
        tokens = (
            pc.index_in(words.values(ASCII_LOWER), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        match_lengths = np.zeros(len(words), np.int64)
        id_lists = []
        for (start, end), previous_ids in zip(
            pairwise(words.bounds), item_ids.to_pylist()
        ):
            matched_ids = self._stream(
                tokens[start:end].tolist(), match_lengths[start:end]
            )
            id_lists.append(sorted(matched_ids.union(previous_ids) - {None}))
        match_ends = np.flatnonzero(match_lengths) + 1
        hit_mask = covered(
            match_ends - match_lengths[match_ends - 1], match_ends, len(words)
        ) | words.within(spans)
        return to_struct_array(
            n_words=words.per_text,
            n_hit=words.count(hit_mask),
            hit_spans=words.spans(hit_mask),
            item_ids=pa.array(id_lists, pa.list_(pa.string())),
            cut=words.without(hit_mask),
        )

    def _stream(self, tokens: list[int], match_lengths: np.ndarray) -> set:
        """Store the longest window ending at each token in ``match_lengths``; return matched ids."""
        matched_windows = set()
        for stop, state, length in self.automaton.matches(tokens, self.shortest):
            while state := self.nearest[state]:
                for width in self.windows[state]:
                    if width <= length:
                        match_lengths[stop - 1] = max(match_lengths[stop - 1], width)
                        matched_windows.add((state, width))
                state = self.automaton.link[state]
        return set().union(
            *(self.windows[state][width] for state, width in matched_windows)
        )

"""Find repeated passages in a corpus without shuffling one row per word.

1. Each window of words is represented by an anchor: the shorter n-gram within it that has the
   minimum hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors
   and adjacent windows usually share one, so counting anchors is cheap and has no false negatives.
2. Only the windows around recurring anchors get a 96-bit hash. Windows confirmed to occur earlier
   are merged into passages.
3. Each passage's words are extracted from that earlier occurrence (its origin) as a search phrase.

In the first two steps, each block of texts resolves its own duplicates locally and contributes each
hash to the global count only once. This limits skew: a passage found in a third of all documents
produces a group with just one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    floor,
    lag,
    struct,
    when,
)

from pannier.llm.blocks import map_blocks_to_rows
from pannier.llm.words import Words
from pannier.operators.joins import broadcast_if_small, join_lookup
from pannier.runtime.scratch import MeasuredTable, measure_and_release

#: Columns that identify a document and define its sort order.
DOCUMENT_KEY = ["id", "tie"]
ORIGIN_KEY = ["origin_id", "origin_tie"]

#: Maximum windows per phrase. Longer passages are split into overlapping phrases.
PHRASE_WINDOWS = 1_000

#: Maximum number of phrases extracted from a document in one batch.
PHRASES_PER_BATCH = 10_000

#: Odd multipliers for the two parts of a window's hash.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def find_recurring_phrases(texts: DataFrame, window: int) -> DataFrame:
    """Return the previously seen ``phrases`` of each document that contains repeated text.

    ``texts`` must have non-null ``id``, ``tie`` and binary ``text`` columns. Each phrase holds its
    ``words`` and their location: ``origin_id``, ``origin_tie`` and ``start``. Together, the phrases
    cover every window of the document that also occurs earlier in the corpus.
    """
    candidates = texts.join(
        broadcast_if_small(_find_candidate_spans(texts, window)), DOCUMENT_KEY
    )
    passages = _verify_candidates(candidates, window)
    phrase_key = [*ORIGIN_KEY, "start", "stop"]
    phrases = _extract_phrases(texts, passages.frame.select(phrase_key).distinct())
    return (
        join_lookup(passages.frame, phrases, phrase_key)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct("words", *ORIGIN_KEY, "start")).alias("phrases"))
    )


def _anchor_length(window: int) -> int:
    """Return the words per anchor. Shorter anchors are fewer, but recur more often by chance."""
    return max(1, 2 * window // 5)


def _find_candidate_spans(texts: DataFrame, window: int) -> MeasuredTable:
    """Find each document's word ``spans`` where a window with a recurring anchor may start."""
    schema = (
        "id long, tie int, position int, hash long, in_block boolean, settled boolean"
    )
    anchors = map_blocks_to_rows(texts, partial(_extract_anchors, window), schema)
    n_blocks = count("*").over(Window.partitionBy("hash", _salt(col("settled"))))
    recurring = anchors.withColumn("recurs", col("in_block") | (n_blocks > 1)).filter(
        "recurs"
    )
    max_offset = window - _anchor_length(window)
    span = struct(
        (col("first") - max_offset).alias("start"), (col("last") + 1).alias("stop")
    )
    runs = _runs(recurring.repartition(*DOCUMENT_KEY), [], max_step=max_offset + 1)
    return measure_and_release(
        runs.groupBy(DOCUMENT_KEY).agg(collect_list(span).alias("spans"))
    )


def _verify_candidates(candidates: DataFrame, window: int) -> MeasuredTable:
    """Return one row per document and earlier passage it repeats (words ``start`` to ``stop``)."""
    schema = (
        "id long, tie int, position int, hash long, check int, "
        "origin_id long, origin_tie int, origin_position int"
    )
    windows = map_blocks_to_rows(
        candidates, partial(_hash_candidate_windows, window), schema
    )
    location_key = [*DOCUMENT_KEY, "position"]
    salt = _salt(col("origin_id").isNotNull())
    by_hash = Window.partitionBy("hash", "check", salt).orderBy(location_key)
    origin_cols = {
        f"origin_{name}": coalesce(f"origin_{name}", first(name).over(by_hash))
        for name in location_key
    }
    repeats = windows.withColumns(origin_cols).filter(
        array(*location_key) != array(*origin_cols)
    )
    # Two windows are contiguous when both their positions and their origins advance by one word.
    aligned = repeats.select(
        *DOCUMENT_KEY,
        *ORIGIN_KEY,
        col("origin_position").alias("position"),
        (col("position") - col("origin_position")).alias("shift"),
    ).repartition(*DOCUMENT_KEY)
    chunked = aligned.withColumn("part", floor(col("position") / PHRASE_WINDOWS))
    runs = _runs(chunked, [*ORIGIN_KEY, "shift", "part"], max_step=1)
    span_cols = col("first").alias("start"), (col("last") + window).alias("stop")
    return measure_and_release(
        runs.select(*DOCUMENT_KEY, *ORIGIN_KEY, *span_cols).distinct()
    )


def _extract_phrases(texts: DataFrame, passages: DataFrame) -> MeasuredTable:
    """Extract the ``words`` of the distinct ``passages`` from their origin documents."""
    row_number = F.row_number().over(
        Window.partitionBy(ORIGIN_KEY).orderBy("start", "stop")
    )
    span_batches = measure_and_release(
        passages.withColumn("portion", floor(row_number / PHRASES_PER_BATCH))
        .groupBy(*ORIGIN_KEY, "portion")
        .agg(collect_list(struct("start", "stop")).alias("spans"))
        .withColumnsRenamed(dict(zip(ORIGIN_KEY, DOCUMENT_KEY)))
    )
    schema = "origin_id long, origin_tie int, start int, stop int, words binary"
    origins = texts.join(broadcast_if_small(span_batches), DOCUMENT_KEY)
    return measure_and_release(
        map_blocks_to_rows(origins, _extract_block_phrases, schema)
    )


def _salt(is_resolved: Column) -> Column:
    """Return a salt that puts each row already resolved within its block in a separate group."""
    return when(is_resolved, F.hash("id", "position"))


def _runs(df: DataFrame, keys: Sequence[str], max_step: int) -> DataFrame:
    """Return the ``first`` and ``last`` position of each run, per document and ``keys``.

    A gap larger than ``max_step`` starts a new run (gaps and islands).
    """
    by_position = Window.partitionBy(*DOCUMENT_KEY, *keys).orderBy("position")
    is_run_start = col("position") - lag("position").over(by_position) > max_step
    return (
        df.withColumn("run", count_if(is_run_start).over(by_position))
        .groupBy(*DOCUMENT_KEY, *keys, "run")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )


def _extract_anchors(window: int, block: pa.RecordBatch) -> Iterator[dict]:
    """Yield the location and hash of each anchor in the block.

    ``in_block`` flags anchors that recur within the block, and ``settled`` flags every occurrence
    after the first.
    """
    words = Words.split(block["text"])
    hashes = _rolling_hashes(
        _hash_words(words), _anchor_length(window), HASH_MULTIPLIERS[0]
    )
    # Pack the index into the low 32 bits, so the minimum key is the leftmost lowest-hash anchor.
    index_mask = np.uint64(2**32 - 1)
    keys = hashes & ~index_mask | np.arange(len(words), dtype=np.uint64)
    shifts = range(window - _anchor_length(window) + 1)
    min_keys = reduce(np.minimum, (np.roll(keys, -shift) for shift in shifts))
    indices = (min_keys[words.starts_window(window)] & index_mask).astype(np.int64)
    indices = indices[np.diff(indices, prepend=-1) != 0]
    first_indices = _first_occurrence_indices(hashes[indices])
    yield {
        **_locate_words(block, words, indices),
        "hash": hashes[indices].view(np.int64),
        "in_block": np.bincount(first_indices)[first_indices] > 1,
        "settled": first_indices != np.arange(len(first_indices)),
    }


def _hash_candidate_windows(window: int, block: pa.RecordBatch) -> Iterator[dict]:
    """Yield each candidate window with its hash, or its origin if that is in the same block."""
    block = block.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    words = Words.split(block["text"])
    indices = np.flatnonzero(words.within(block["spans"]) & words.starts_window(window))
    word_hashes = _hash_words(words)
    hashes, checks = (
        _rolling_hashes(word_hashes, window, m)[indices] for m in HASH_MULTIPLIERS
    )
    origin_indices = indices[_first_occurrence_indices(hashes, checks)]
    is_first = origin_indices == indices
    origins = _locate_words(block, words, origin_indices)
    yield {
        **_locate_words(block, words, indices),
        **{
            f"origin_{name}": pa.array(origins[name], mask=is_first) for name in origins
        },
        "hash": pa.array(hashes.view(np.int64), mask=~is_first),
        "check": pa.array(checks.view(np.int64) >> 32, mask=~is_first),
    }


def _extract_block_phrases(block: pa.RecordBatch) -> Iterator[dict]:
    words = Words.split(block["text"])
    doc_idx = block["spans"].value_parent_indices().to_numpy()
    start, stop = (bound.to_numpy() for bound in block["spans"].flatten().flatten())
    # If two texts collide on (id, tie), each gets the spans of both, so drop any out of bounds.
    doc_idx, start, stop = np.compress(
        stop <= words.per_text[doc_idx], [doc_idx, start, stop], axis=1
    )
    byte_start = words.start[words.bounds[doc_idx] + start]
    byte_stop = words.stop[words.bounds[doc_idx] + stop - 1]
    for offset in range(0, len(doc_idx), PHRASES_PER_BATCH):
        batch = slice(offset, offset + PHRASES_PER_BATCH)
        yield {
            **{
                origin: block[name].take(doc_idx[batch])
                for origin, name in zip(ORIGIN_KEY, DOCUMENT_KEY)
            },
            "start": start[batch],
            "stop": stop[batch],
            "words": [
                words.data[a:b].tobytes()
                for a, b in zip(byte_start[batch], byte_stop[batch])
            ],
        }


def _hash_words(words: Words) -> np.ndarray:
    encoded = words.values().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _rolling_hashes(word_hashes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """Hash the ``width`` words starting at each word. Hashes that overrun a text are invalid."""
    hashes = np.zeros_like(word_hashes)
    for shift in range(width):
        hashes += np.roll(word_hashes, -shift)
        hashes *= np.uint64(multiplier)
    return hashes


def _first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same keys."""
    order = np.lexsort(keys)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def _locate_words(
    block: pa.RecordBatch, words: Words, indices: np.ndarray
) -> dict[str, np.ndarray]:
    doc_keys = {
        name: block[name].to_numpy()[words.owner[indices]] for name in DOCUMENT_KEY
    }
    return {**doc_keys, "position": words.position(indices)}

"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are read once to compute fingerprints. Fingerprints are deduplicated before the search, so a
group of exact duplicates costs one row, and only ids and fingerprints are shuffled to find groups.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, xxhash64

from pannier.llm.blocks import map_blocks_to_column
from pannier.llm.columns import pack_row, unpack_row, encode_utf8
from pannier.llm.hamming_trie import hamming_links
from pannier.operators.graph import connected_components
from pannier.operators.joins import broadcast_if_small, join_lookup
from pannier.runtime.scratch import materialize, measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: Batch size for accumulating bit counts over the shingles of a long text.
SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes, counting duplicates. Null texts and texts
    with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    return map_blocks_to_column(
        partial(_compute_fingerprints, shingle_words), "long", encode_utf8(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is labelled with its smallest id. Null and empty texts share fingerprint 0 and are
    linked as usual. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Empty input returns an empty result.
    """
    return _add_canonical_docs(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        col("doc.id").alias(id_col),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily.
    """
    members = _add_canonical_docs(docs, id_col, text_col, shingle_words, max_distance)
    is_canonical = col("is_keeper")
    duplicates = measure(
        members.groupBy("doc", (col("doc") == col("keeper")).alias("is_keeper"))
        .count()
        .filter(~is_canonical | (col("count") > 1)),
        n_repeated=count_if(is_canonical),
    )
    packed = pack_row(docs, doc=_document_sort_key(id_col, text_col))
    flagged = packed.join(broadcast_if_small(duplicates), "doc", "left")
    deduplicated = flagged.filter(is_canonical.isNull())
    if duplicates.figures["n_repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(is_canonical).dropDuplicates(["doc"])
        )
    return unpack_row(deduplicated)


def _document_sort_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies a document and sorts by id (nulls last), then text hash."""
    doc_id = col(id_col)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_col).alias("content"),
    )


def _add_canonical_docs(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``keeper`` (its group's smallest ``doc``)."""
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select(_document_sort_key(id_col, text_col).alias("doc"), fingerprint)
    )
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc"), count("*")))
    distinct = distinct.toDF("fingerprint", "keeper", "n_docs")

    components = connected_components(
        hamming_links(distinct.select("fingerprint"), max_distance)
    )
    duplicates = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("n_docs") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_doc = F.min("keeper").alias("keeper")
    size = count("*").alias("size")
    groups = measure(duplicates.groupBy("component").agg(canonical_doc, size))
    canonical_lookup = measure(
        join_lookup(duplicates.drop("keeper"), groups, ["component"], load="size")
    )
    joined = join_lookup(
        hashed, canonical_lookup, ["fingerprint"], "left", load="n_docs"
    )
    return joined.withColumn("keeper", coalesce("keeper", "doc"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = [
        _majority_bits(text.lower().split(), shingle_words)
        for text in texts.to_pylist()
    ]
    return pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return 64 flags, in memory order, for the bits set in over half of the shingle hashes."""
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles

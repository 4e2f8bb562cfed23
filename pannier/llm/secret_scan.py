"""Scan texts for credentials with a trigram inverted index, using only DataFrame expressions.

Each rule's regex is compiled to a Boolean query over trigrams. Intersecting the postings of those
trigrams gives the rule's candidate documents, and the regex runs only on those. A rule with no
required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pannier.llm.columns import null_to_empty, pack_row, unpack_row
from pannier.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from pannier.operators.joins import broadcast_if_small
from pannier.runtime.scratch import materialize, measure_stored

#: Texts are indexed in overlapping chunks of this many bytes to keep row size bounded.
CHUNK_BYTES = 4096


@dataclass(frozen=True)
class SecretRule:
    """Detects one ``kind`` of secret as the leftmost, non-overlapping matches of a Java regex.

    A match is dropped if its ``group`` has fewer than ``min_length`` characters. The regex must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
)


def build_trigram_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build ``(trigram, doc)`` postings for the distinct byte trigrams of each lowercased text.

    Stored sorted by ``trigram``, the index can be reused by later scans with any rules. If it is
    not stored, Spark pushes a scan's trigram filter below the shuffle, so unused postings are never
    materialized.
    """
    lowercased = docs.select(
        _document_key(id_col), lower(text_col).cast("binary").alias("bytes")
    )
    chunks = _split_into_chunks(lowercased, CHUNK_BYTES)
    return (
        _split_into_chunks(chunks, 1)
        .select(col("bytes").alias("trigram"), col("doc"))
        .distinct()
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the ``(kind, start, end)`` of every match, sorted by start, then rule order.

    Offsets are zero-based code points, ``end`` is exclusive, and a span covers the whole match.
    Matches of different rules may overlap. ``index`` is an optional stored result of
    ``build_trigram_index`` for these documents.

    Null and empty texts have no secrets. Each row is verified against its own text, so null and
    duplicate ids are safe. Empty input returns an empty result.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    packed = pack_row(docs, doc=_document_key(id_col))
    if index_queries:
        postings = (
            build_trigram_index(docs, id_col, text_col) if index is None else index
        )
        candidates = measure_stored(materialize(_candidates(postings, index_queries)))
        packed = packed.join(broadcast_if_small(candidates), "doc", "left")
    # Add the text column after the join to avoid shuffling each text twice.
    packed = packed.withColumn("text", null_to_empty(col("row")[text_col]))

    rule_spans = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            array_contains("rules", rule_id) if rule_id in index_queries else lit(True)
        )
        has_match = is_candidate & col("text").rlike(rule.pattern)
        rule_spans.append(
            when(has_match, _find_match_spans(col("text"), rule, rule_id)).otherwise(
                array()
            )
        )
    secrets = transform(
        sort_array(concat(*rule_spans)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return unpack_row(packed, secrets=secrets)


def _document_key(id_col: str) -> Column:
    """Hash the document id into an index key. Collisions only produce extra candidates."""
    return xxhash64(col(id_col).cast("string")).alias("doc")


def _split_into_chunks(df: DataFrame, step: int) -> DataFrame:
    """Split ``bytes`` into overlapping chunks of ``step`` trigrams that cover every trigram."""
    last_start = length("bytes") - 2
    starts = when(last_start > 0, sequence(lit(1), last_start, lit(step)))
    chunk = substring("bytes", col("start"), step + 2).alias("bytes")
    return df.withColumn("start", explode(starts)).select("doc", chunk)


def _candidates(postings: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc`` that satisfies any query, with the matching rule ids in ``rules``."""
    trigrams = sorted(
        {trigram.encode() for query in queries.values() for trigram in query.trigrams}
    )
    matched_rules = [
        when(query.holds(col("present")), rule_id) for rule_id, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(trigrams))
        .groupBy("doc")
        .agg(collect_list("trigram").alias("present"))
        .select("doc", array_compact(array(*matched_rules)).alias("rules"))
        .filter(size("rules") > 0)
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans, computing offsets as prefix sums of gap and match lengths."""

    def group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), length)

    deltas = zip_with(
        split(text, rule.pattern), group_lengths(0), lambda gap, n: length(gap) + n
    )
    matches = arrays_zip(
        _prefix_sums(deltas).alias("end"),
        group_lengths(0).alias("length"),
        group_lengths(rule.group).alias("checked"),
    )
    return transform(
        F.filter(matches, lambda match: match["checked"] >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["length"]).alias("start"),
            lit(rule_id).alias("rule"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending each sum would copy the array."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        updated = transform(
            sums, lambda x, i: x + coalesce(get(sums, i - shift), lit(0))
        )
        return when(shift < size(sums), updated).otherwise(sums)

    return aggregate(lit([2**power for power in range(31)]), values, add_shifted)

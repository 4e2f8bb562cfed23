"""Dense features and lexicons for detecting abusive language.

A short built-in list covers common English abuse. Two more lexicons, of words and of word stems,
are learned from labelled texts, so they adapt to the languages in the training data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, make_valid_utf8, when

from pannier.llm.blocks import (
    map_blocks_to_column,
    map_blocks_to_rows,
    lengths_to_offsets,
)
from pannier.llm.columns import null_to_empty
from pannier.llm.words import Words, byte_class, unflatten_bytes, flatten_bytes

#: Common English insults and profanity.
BUILT_IN_LEXICON = """
    asshole assholes bastard bastards bitch bitches bullshit cretin cunt dickhead dumb dumbass fuck
    fucker fucking hateful idiot idiotic idiots imbecile jackass jerk loser losers moron moronic
    morons motherfucker prick retard retarded scum scumbag shit shitty slut stupid twat wanker whore
""".split()

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur  du dich dir dein deine euch
    tu toi te ton ta tes vous votre  tú tus usted ustedes vosotros
""".split()

#: Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)

#: Matches digits, ``@``, ``$`` or ``*`` between letters, or the same letter three times in a row.
OBFUSCATION = "|".join(
    [r"\pL[0-9@$*]+\pL", *(3 * letter for letter in string.ascii_lowercase)]
)

WORD_BYTES = byte_class(rb"[0-9A-Za-z@$*'\x80-\xFF]")
PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
EMPHASIS = byte_class(rb"[!?]")

#: Prefix lengths used to derive terms from a word; 0 means the whole word.
TERM_LENGTHS = (0, 4, 5, 6, 7)

#: A term is learned if its odds of being in a toxic text exceed the baseline odds by this factor,
#: and its evidence, a log-likelihood ratio, reaches the weak threshold.
MIN_ODDS_RATIO = 20
EVIDENCE_LEVELS = {"weak": 4.0, "strong": 10.0}

#: A lexicon hit counts as targeted if a second-person pronoun occurs within this many words.
PROXIMITY_WORDS = 5

#: Sentinel label for texts outside the lexicon's training set.
UNSEEN = 2


@dataclass(frozen=True)
class Lexicon:
    """Learned terms, stored as one table of ``term`` and evidence per entry in ``TERM_LENGTHS``.

    There are three evidence columns, named by label: with one clean training text left out, with
    one toxic training text left out, and over the full sample. The leave-one-out values keep a
    training text's own label from leaking into its features, so they resemble those of unseen text.
    """

    terms: dict[int, pa.Table]

    @classmethod
    def learn(cls, examples: DataFrame, base_rate: float) -> Lexicon:
        """Fit on a bounded sample of ``text`` and ``label`` that contains both classes."""
        texts = examples.select(_sanitize_utf8("text").alias("text"), "label")
        term_counts = map_blocks_to_rows(
            texts, _count_terms, "length int, term string, toxic long, clean long"
        )
        n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
        counts_by_label = [
            (n_toxic, n_clean - 1),
            (n_toxic - 1, n_clean),
            (n_toxic, n_clean),
        ]
        evidence = {
            str(n): _log_likelihood_ratio(*pair, base_rate)
            for n, pair in enumerate(counts_by_label)
        }
        table = (
            term_counts.groupBy("length", "term")
            .agg(*(expr.alias(label) for label, expr in evidence.items()))
            .filter(greatest(*evidence) >= min(EVIDENCE_LEVELS.values()))
            .toArrow()
        )
        return cls({n: table.filter(pc.field("length") == n) for n in TERM_LENGTHS})

    def features(self, text: Column | str, label: Column | None = None) -> Column:
        """Return the feature array for each full text. Pass ``label`` only for training texts."""
        label = lit(UNSEEN) if label is None else label
        return map_blocks_to_column(
            self._feature_rows, "array<double>", _sanitize_utf8(text), label.cast("int")
        )

    def named_features(
        self, texts: pa.Array, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return a mapping from feature name to an array with one value per text."""
        words, word_ids, vocab = _tokenize(texts)
        normalized = _normalize_words(vocab)
        n_words = np.maximum(words.per_text, 1)

        def to_word_mask(vocab_mask: pa.Array) -> np.ndarray:
            return vocab_mask.to_numpy(zero_copy_only=False)[word_ids]

        features = {"n_words": words.per_text}
        hits = {
            "built_in": to_word_mask(pc.is_in(normalized, pa.array(BUILT_IN_LEXICON)))
        }
        evidence_by_length = [
            self._look_up(normalized, length) for length in TERM_LENGTHS
        ]
        for kind, table in (
            ("word", evidence_by_length[0]),
            ("stem", np.max(evidence_by_length[1:], axis=0)),
        ):
            evidence = table[labels[words.owner], word_ids]
            hits |= {
                f"{name}_{kind}": evidence >= threshold
                for name, threshold in EVIDENCE_LEVELS.items()
            }
            features[f"best_{kind}"] = max_evidence = np.zeros(
                len(texts), evidence.dtype
            )
            np.maximum.at(max_evidence, words.owner, evidence)
        for name, is_hit in hits.items():
            features[f"{name}_hits"] = words.count(is_hit)
            features[f"{name}_density"] = words.count(is_hit) / n_words

        is_abusive = hits["built_in"] | hits["strong_word"] | hits["strong_stem"]
        is_second_person = to_word_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))
        is_obfuscated = to_word_mask(
            pc.match_substring_regex(vocab, OBFUSCATION, ignore_case=True)
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 2)
        )
        word_masks = {
            "second_person": is_second_person,
            "aimed_abuse": is_abusive & _is_near_marked_word(words, is_second_person),
            "shouting": to_word_mask(is_all_caps),
            "capitals": to_word_mask(pc.not_equal(vocab, pc.utf8_lower(vocab))),
            "obfuscation": is_obfuscated,
            "obfuscated_abuse": is_obfuscated & is_abusive,
        }
        features |= {
            name: words.count(mask) / n_words for name, mask in word_masks.items()
        }
        for name, byte_mask in (("punctuation", PUNCTUATION), ("emphasis", EMPHASIS)):
            positions = np.flatnonzero(byte_mask[words.data])
            features[name] = (
                np.diff(np.searchsorted(positions, words.byte_bounds)) / n_words
            )
        return features

    def _feature_rows(self, texts: pa.Array, labels: pa.Array) -> pa.Array:
        rows = np.column_stack(
            list(self.named_features(texts, labels.to_numpy()).values())
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )

    def _look_up(self, normalized: pa.Array, length: int) -> np.ndarray:
        """Return term evidence indexed by label and word, with 0 for unknown terms."""
        table = self.terms[length]
        indices = (
            pc.index_in(_truncate_terms(normalized, length), table["term"])
            .fill_null(len(table))
            .to_numpy()
        )
        columns = [np.append(table[str(label)], 0) for label in range(UNSEEN + 1)]
        return np.array(columns, np.float32)[:, indices]


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Split texts and return the words, their vocabulary indices and the vocabulary."""
    words = Words.split(texts, WORD_BYTES)
    encoded = words.values().dictionary_encode()
    return words, encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())


def _normalize_words(vocab: pa.Array) -> pa.Array:
    """Lowercase each word, decode leetspeak and keep only letters and combining marks."""
    data, offsets = flatten_bytes(pc.utf8_lower(vocab))
    decoded = unflatten_bytes(LEETSPEAK_TABLE[data], offsets).cast(pa.string())
    return pc.replace_substring_regex(decoded, r"[^\pL\pM]+", "")


def _truncate_terms(normalized: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(normalized, 0, length) if length else normalized


def _is_near_marked_word(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Return a mask of words within ``PROXIMITY_WORDS`` of a marked word in the same text."""
    positions = np.arange(len(words))
    prefix_sums = lengths_to_offsets(is_marked)
    window_start = np.maximum(positions - PROXIMITY_WORDS, words.bounds[words.owner])
    window_end = np.minimum(
        positions + PROXIMITY_WORDS + 1, words.bounds[words.owner + 1]
    )
    return prefix_sums[window_end] > prefix_sums[window_start]


def _count_terms(block: pa.RecordBatch) -> Iterator[dict]:
    """Yield the toxic and clean document frequencies of each term in a block."""
    words, word_ids, vocab = _tokenize(block["text"])
    normalized = _normalize_words(vocab)
    is_toxic = block["label"].to_numpy() == 1
    for length in TERM_LENGTHS:
        terms = _truncate_terms(normalized, length).dictionary_encode()
        term_doc_keys = (
            terms.indices.to_numpy()[word_ids].astype(np.int64) * len(block)
            + words.owner
        )
        term_ids, doc_indices = np.divmod(
            pc.unique(term_doc_keys).to_numpy(), len(block)
        )
        n_terms = len(terms.dictionary)
        yield {
            "length": np.full(n_terms, length),
            "term": terms.dictionary,
            "toxic": np.bincount(term_ids[is_toxic[doc_indices]], minlength=n_terms),
            "clean": np.bincount(term_ids[~is_toxic[doc_indices]], minlength=n_terms),
        }


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate.

    The result is 0 unless the odds ratio exceeds ``MIN_ODDS_RATIO`` and the term occurs in more
    than one toxic text.
    """
    n_clean = greatest(n_clean, lit(0))

    def class_contribution(count: Column, prior: float) -> Column:
        return when(
            count > 0, count * log(count / (n_toxic + n_clean) / prior)
        ).otherwise(0.0)

    exceeds_min_odds = n_toxic * (1 - base_rate) > MIN_ODDS_RATIO * n_clean * base_rate
    llr = class_contribution(n_toxic, base_rate) + class_contribution(
        n_clean, 1 - base_rate
    )
    return when(exceeds_min_odds & (n_toxic > 1), llr).otherwise(0.0)

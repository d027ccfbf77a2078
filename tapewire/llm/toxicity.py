"""Detect toxic passages as maximal-scoring segments of word log-odds.

Words that are far more common in toxic than in clean documents are scored by their log-odds under
a Dirichlet prior (Monroe et al., 2008); all other words get a small penalty. One linear scan finds
every maximal segment of a text (Ruzzo and Tompa, 1999). The extreme-value distribution of segment
scores (Karlin and Altschul, 1990 and 1993) gives the expected number of segments scoring at least
as high in a clean text of the same length, so length alone neither flags a text nor dilutes a short
insult in it. The sum statistic of a text's segments is its evidence, which Platt scaling converts
to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from tapewire.llm.arrays import (
    RaggedArray,
    run_start_mask,
    ngram_hashes,
    mix64,
    run_offsets,
)
from tapewire.llm.characters import NUMBER, classify_chars, build_char_class_table
from tapewire.llm.frames import (
    OutputSchema,
    cast_to_string,
    passing_scratch,
    slice_batches,
    with_computed_columns,
)
from tapewire.llm.words import WordSpans
from tapewire.operators.grouping import join_lookup_table, union_all

_STEM_LENGTH = 4
_CONTEXT_WORDS = 5
# A term is toxic if its odds ratio is at least 10 and its log-likelihood ratio is significant.
_MIN_LOG_ODDS = math.log(10)
_MIN_EVIDENCE = 10.0
# The sampled labels are broadcast, at about 30 bytes each.
_MAX_DOCUMENTS = 2_000_000
# Evidence is capped here (about 1 in 20,000) for calibration, as higher values add no information.
_DECISIVE_THRESHOLD = 10.0


class Segment(NamedTuple):
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, fallback stem scores for unlisted words, and the null distribution of segments.

    A clean text of ``n`` words is expected to contain ``scale * n * exp(-s)`` segments that
    score ``s`` or more.
    """

    words: dict[str, float]
    stems: dict[str, float]
    penalty: float = 1.0
    scale: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def log_odds(self, words: Iterable[str]) -> np.ndarray:
        """Return the log-odds of each word, or zero if it is not toxic."""
        get_word = self.words.get
        get_stem = self.stems.get
        return np.array(
            [get_word(word, get_stem(word[:_STEM_LENGTH], 0.0)) for word in words],
            float,
        )

    def segments(self, positions: list[int], scores: list[float]) -> list[Segment]:
        """Return the maximal segments for these toxic words, as indexes into ``positions``."""
        steps = [scores[0]]
        for previous, position, score in zip(positions, positions[1:], scores[1:]):
            steps += [-self.penalty * (position - previous - 1), score]
        return [
            Segment(s.start // 2, s.end // 2 + 1, s.score)
            for s in find_maximal_segments(steps)
        ]

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log E-value of a segment score in a text of ``num_words`` words."""
        return score - math.log(max(self.scale * num_words, 1.0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * evidence)


def _sum_statistic(normalized_scores: list[float]) -> float:
    """Return the Karlin-Altschul sum statistic of the top ``r`` segments, maximised over ``r``."""
    best, total = 0.0, 0.0
    for count, value in enumerate(
        sorted(filter(lambda s: s > 0, normalized_scores), reverse=True)
    ):
        total += value
        log_orderings = math.lgamma(count + 2) + math.lgamma(count + 1)
        best = max(best, min(total, total - count * math.log(total) + log_orderings))
    return best


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal scoring subsequences in order, in linear time (Ruzzo-Tompa).

    Each candidate links to the nearest earlier one that starts at a lower cumulative score, so
    the search for a candidate to merge with never visits the same one twice.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        start, low, total = i, total, total + score
        lower_idx = len(stack) - 1
        while score > 0:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                stack.append((start, i + 1, low, total, lower_idx))
                break
            start, _, low, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 20_000,
    prior_strength: float = 1.0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_documents`` labelled keys, sampled by hash.

    A word is counted once per distinct five-word context, so duplicates and boilerplate cannot
    make their words look toxic. Consecutive repeats of a word count once. The prior adds
    ``prior_strength`` pseudo-counts to each term, split by the overall class proportions. The
    model keeps every discriminative term, so its size is bounded by the sample's vocabulary.

    Null keys, labels and texts are ignored, and a key with conflicting labels is toxic. If either
    class has no words, the model scores everything 0.
    """
    if not 0 < max_documents <= _MAX_DOCUMENTS:
        raise ValueError(f"max_documents must be from 1 to {_MAX_DOCUMENTS}.")
    targets = labels.select(
        col(key).alias("key"), (col(label).cast("int") > 0).alias("toxic")
    )
    sample = targets.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(xxhash64("key"), "key").limit(max_documents)
    texts = documents.select(
        col(key).alias("key"), col(text).cast("string").alias("text")
    )
    labelled = texts.join(broadcast(sample), "key")
    with passing_scratch(documents.sparkSession) as scratch:
        counts = scratch.write(_count_word_contexts(labelled))
        n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not n_toxic or not n_clean:
            return ToxicityModel({}, {})
        terms = _select_discriminative_terms(
            counts, n_toxic / (n_toxic + n_clean), prior_strength
        )
    model = _fit_null_distribution(terms, n_toxic)
    evidence_bin = F.round(least("evidence", lit(_DECISIVE_THRESHOLD)), 1)
    histogram = (
        score(labelled, model).groupBy(evidence_bin, col("toxic").cast("int")).count()
    )
    intercept, slope = _fit_platt_scaling(
        *np.array(sorted(histogram.collect()), float).T
    )
    return replace(model, intercept=intercept, slope=slope)


def score(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    significance: float = 0.05,
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``evidence`` and ``passages``.

    A passage is a maximal segment with an E-value of at most ``significance``. It has UTF-8 byte
    offsets ``start`` and ``end`` (exclusive), its ``log_odds`` and its ``e_value``. A text that is
    null, empty or free of toxic words has no passages, zero evidence and the lowest score. Rows
    are scored independently, so duplicates get the same result. Existing columns with these three
    names are replaced, there is no shuffle, and empty input gives empty output.
    """
    char_classes = build_char_class_table()

    def score_batch(column: pa.Array) -> list:
        texts = RaggedArray.of_bytes(column)
        words = _tokenize_words(texts, char_classes)
        log_odds = model.log_odds(words.lowered())[words.codes]
        hits = np.flatnonzero(log_odds)
        row_ids = np.searchsorted(words.offsets, hits, "right") - 1
        evidence = np.zeros(texts.rows)
        passages = [[] for _ in range(texts.rows)]
        offsets = run_offsets(row_ids)
        for first, stop in zip(offsets, offsets[1:]):
            row, positions = row_ids[first], hits[first:stop]
            segments = model.segments(positions.tolist(), log_odds[positions].tolist())
            num_words, text_start = (
                words.offsets[row + 1] - words.offsets[row],
                texts.offsets[row],
            )
            normalized_scores = [
                model.surprise(segment.score, num_words) for segment in segments
            ]
            evidence[row] = _sum_statistic(normalized_scores)
            for (start, end, total), normalized in zip(segments, normalized_scores):
                if math.exp(-normalized) <= significance:
                    span = (
                        words.starts[positions[start]],
                        words.ends[positions[end - 1]],
                    )
                    passages[row].append(
                        (
                            *(offset - text_start for offset in span),
                            total,
                            math.exp(-normalized),
                        )
                    )
        return [model.probability(evidence), evidence, passages]

    added_schema = (
        "score double, evidence double, "
        "passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
    )
    return with_computed_columns(
        cast_to_string(documents, text), [text], added_schema, lambda: score_batch
    )


def _tokenize_words(texts: RaggedArray, char_classes: np.ndarray) -> WordSpans:
    """Split texts into runs of letters and digits."""
    chars = classify_chars(texts.values, texts.offsets, char_classes)
    widths = np.diff(chars.positions, append=len(texts.values))
    return WordSpans.where(texts, np.repeat(chars.classes <= NUMBER, widths))


def _count_word_contexts(labelled: DataFrame) -> DataFrame:
    """Count the distinct contexts of each lowercased word in toxic and in clean documents."""
    output = OutputSchema(
        labelled.sparkSession, "term string, context int, toxic boolean"
    )
    char_classes = build_char_class_table()

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ["text"]):
            words = _tokenize_words(RaggedArray.of_bytes(batch["text"]), char_classes)
            terms = words.lowered()
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, terms)), np.uint64
            )
            row_ids = RaggedArray(words.codes, words.offsets).owners()
            is_run_start = run_start_mask(hashes[words.codes]) | run_start_mask(row_ids)
            codes = words.codes[is_run_start]
            row_ids = row_ids[is_run_start]
            # Zero-pad each text so that its contexts never include words from adjacent texts.
            positions = np.arange(len(row_ids)) + row_ids * _CONTEXT_WORDS
            padded = np.zeros(len(row_ids) + len(batch) * _CONTEXT_WORDS, np.uint64)
            padded[positions + _CONTEXT_WORDS // 2] = hashes[codes]
            contexts = mix64(ngram_hashes(padded, _CONTEXT_WORDS)[positions]).astype(
                np.int32
            )
            term_column = pa.array(terms, pa.string()).take(codes)
            yield output(term_column, contexts, batch["toxic"].take(row_ids))

    unique = (
        labelled.select("text", "toxic")
        .mapInArrow(extract_contexts, output.schema)
        .distinct()
    )
    is_toxic = col("toxic")
    return unique.groupBy("term").agg(
        count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    )


def _select_discriminative_terms(
    counts: DataFrame, base_rate: float, strength: float
) -> list:
    """Collect toxic stems, toxic words, and words with a toxic stem, each with its own score.

    Stems are the fallback for out-of-vocabulary words, so they are scored on distinct word counts.
    This stops one frequent insult from raising the score of harmless words with the same prefix.
    """

    def with_log_odds(df: DataFrame) -> DataFrame:
        toxic, clean = col("toxic"), col("clean")
        odds = (toxic + strength * base_rate) / (clean + strength * (1 - base_rate))
        log_odds = log(odds) - math.log(base_rate / (1 - base_rate))

        def llr_term(count: Column, expected_rate: float) -> Column:
            ratio = count / ((toxic + clean) * expected_rate)
            return when(count > 0, count * log(ratio)).otherwise(0)

        evidence = llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate)
        is_discriminative = (log_odds >= _MIN_LOG_ODDS) & (evidence >= _MIN_EVIDENCE)
        return df.withColumn("log_odds", when(is_discriminative, log_odds))

    words = with_log_odds(counts).withColumn("stem", substring("term", 1, _STEM_LENGTH))
    stems = words.where(length("term") >= _STEM_LENGTH).groupBy("stem")
    mostly_clean = col("clean") > col("toxic")
    word_counts = count_if(~mostly_clean).alias("toxic"), count_if(mostly_clean).alias(
        "clean"
    )
    stems = with_log_odds(stems.agg(*word_counts))
    stems = stems.where(col("log_odds").isNotNull()).select("stem", "toxic", "log_odds")
    stem_scores = stems.select("stem", col("log_odds").alias("inherited"))
    # A word takes its stem's score if that is higher, unless it was mostly seen in clean texts.
    word_score = coalesce("log_odds", lit(0.0))
    final_score = when(mostly_clean, word_score).otherwise(
        greatest(word_score, "inherited")
    )
    words = join_lookup_table(words, stem_scores, ["stem"])
    words = words.where(coalesce("log_odds", "inherited").isNotNull())
    terms = union_all(
        [words.select("term", "toxic", final_score.alias("log_odds")), stems]
    )
    return sorted(terms.collect(), key=lambda row: (row.term or "", row.stem or ""))


def _fit_null_distribution(terms: list, n_toxic: int) -> ToxicityModel:
    """Derive the penalty and the extreme-value distribution from the rates of the toxic words."""
    words = {row.term: row.log_odds for row in terms if row.term is not None}
    stems = {row.stem: row.log_odds for row in terms if row.stem is not None}
    scored = [
        (row.toxic, row.log_odds)
        for row in terms
        if row.term is not None and row.log_odds
    ]
    if not scored:
        return ToxicityModel({}, {})
    counts, scores = np.array(scored).T
    toxic_rates = counts / (n_toxic + 1)
    clean_rates = toxic_rates * np.exp(-scores)
    penalty = math.log((1 - clean_rates.sum()) / (1 - toxic_rates.sum()))
    scores = np.append(scores, -penalty)
    rates = np.append(clean_rates, 1 - clean_rates.sum())
    # Log-likelihood ratios have E[exp(score)] = 1, so the tail decays as exp(-score).
    # The scale assumes a random walk with small negative drift and rare upward jumps
    # (Iglehart, 1972).
    drift = rates @ scores
    entropy = rates @ (scores * np.exp(scores))
    return ToxicityModel(words, stems, penalty, float(drift**2 / entropy))


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. Platt's smoothed targets keep both finite."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features, coefs = np.column_stack([np.ones_like(evidence), evidence]), np.zeros(2)

    def loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    for _ in range(100):
        predicted = _sigmoid(features @ coefs)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (predicted - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

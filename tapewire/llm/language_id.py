"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte of every text, and a document's probabilities are the mean over
its bytes. Texts are split into fixed-length chunks that are processed in parallel, so a long text
adds batch entries rather than time steps. Only training uses a sample.

A network trained only on known languages is overconfident on out-of-distribution input. It
therefore has a final "no language" class, which is trained on synthetic gibberish.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from tapewire.llm import gru
from tapewire.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tapewire.llm.characters import LETTER, classify_chars, build_char_class_table
from tapewire.llm.frames import (
    ScratchSpace,
    cast_to_string,
    passing_scratch,
    with_computed_columns,
)
from tapewire.llm.gibberish import generate_gibberish
from tapewire.operators.grouping import get_top_n_per_group

UNDETERMINED = "und"
CHUNK_BYTES = 64

_TRAINING_BATCH_SIZE = 64
_GIBBERISH_BATCH_SIZE = 24
_INFERENCE_BATCH_SIZE = 512
_LEARNING_RATE = 0.03
# One in N sampled texts per language is held out to calibrate the familiarity threshold.
_HOLDOUT_ONE_IN = 5


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier.

    A text whose ``familiarity`` is below ``least_familiarity`` matches none of its languages.
    """

    languages: tuple[str, ...]
    network: gru.GruNetwork
    least_familiarity: float = 0.0

    def label_bytes(self, text: str) -> list[str]:
        """Predict the language of each UTF-8 byte of a text, to show where languages switch."""
        symbols, _ = _stretches(RaggedArray.of_bytes(pa.array([text])))
        labels = self.network.probabilities(symbols.T)[:, :-1].argmax(axis=1)
        return [self.languages[label] for label in labels.T[symbols != gru.PADDING]]

    def pooled(self, texts: RaggedArray) -> np.ndarray:
        """Mean-pool the language probabilities over each text's bytes; empty texts get zeros."""
        symbols, text_indices = _stretches(texts)
        sums = np.zeros((texts.rows, len(self.languages)))
        for start in range(0, len(symbols), _INFERENCE_BATCH_SIZE):
            batch = symbols[start : start + _INFERENCE_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            masked_probs = (
                self.network.probabilities(batch)[:, :-1]
                * (batch != gru.PADDING)[:, None]
            )
            np.add.at(
                sums,
                text_indices[start : start + _INFERENCE_BATCH_SIZE],
                masked_probs.sum(axis=0).T,
            )
        return sums / np.maximum(texts.lengths, 1)[:, None]


def train(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_texts: int = 10_000,
    false_drop_rate: float = 0.005,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageIdModel:
    """Train on at most ``max_texts`` rows that have a language label and contain a letter.

    Every language gets an equal quota of the sample; having more languages than ``max_texts``
    raises an error. Texts are deduplicated and sampled by hash, so the model does not depend on
    partitioning. Each step uses new chunks from random offsets in the sampled texts. By default,
    ``units`` and ``steps`` scale with the logarithm of the number of languages.

    A fifth of the sample is held out and scored in full. The familiarity threshold is half the
    ``false_drop_rate`` quantile of those scores, so it is valid for any number of languages.
    If there are no usable rows, the model has no languages and predicts ``und`` for every text.
    """
    rows = labelled_df.select(
        col(language).cast("string").alias("language"),
        col(text).cast("string").alias("text"),
    ).dropna()
    rng = np.random.default_rng(seed)
    with passing_scratch(labelled_df.sparkSession) as scratch:
        sample = _stratified_sample(
            rows.where(col("text").rlike(r"\p{L}")), max_texts, seed, scratch
        )
        languages = tuple(
            sorted(row[0] for row in sample.select("language").distinct().collect())
        )
        label_bits = math.ceil(math.log2(max(len(languages), 4)))
        network = gru.GruNetwork.initial(
            units or 8 + 4 * label_bits, len(languages) + 1, rng
        )
        if not languages:
            return LanguageIdModel(languages, network)

        steps, is_held_out = (
            steps or 200 + 100 * label_bits,
            col("place") % _HOLDOUT_ONE_IN == 0,
        )
        chunks_per_language = math.ceil(steps * _TRAINING_BATCH_SIZE / len(languages))
        chunk_table = _sample_chunks(sample.where(~is_held_out), chunks_per_language)
        labels = np.searchsorted(
            np.array(languages, object), chunk_table["language"].to_numpy()
        )
        chunks, _ = _stretches(RaggedArray.of_bytes(chunk_table["stretch"]))
        batches = _iter_training_batches(chunks, labels, languages, rng)
        model = LanguageIdModel(
            languages, gru.train(network, batches, steps, _LEARNING_RATE)
        )
        holdout_scores = (
            identify_language(sample.where(is_held_out), model)
            .select("familiarity")
            .toArrow()
        )
    if not len(holdout_scores):
        return model
    quantile = np.quantile(
        holdout_scores["familiarity"].to_numpy(), false_drop_rate, method="lower"
    )
    return replace(model, least_familiarity=float(quantile) / 2)


def identify_language(
    documents: DataFrame, model: LanguageIdModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability ``score``.

    ``familiarity`` is the total probability of all the model's languages. A text that is null or
    has no letters gets ``und`` with 0 for both. Ties go to the language that sorts first. Rows are
    scored independently, so duplicate rows get the same result. Existing columns with these three
    names are replaced, no shuffle is needed, and empty input gives empty output.
    """
    char_classes = build_char_class_table()

    def predict_batch(column: pa.Array) -> list:
        texts = RaggedArray.of_bytes(column)
        if not model.languages:
            return [
                [UNDETERMINED] * texts.rows,
                np.zeros(texts.rows),
                np.zeros(texts.rows),
            ]
        chars = classify_chars(texts.values, texts.offsets, char_classes)
        letter_counts = np.diff(
            np.searchsorted(chars.positions[chars.classes == LETTER], texts.offsets)
        )
        probs = model.pooled(texts) * (letter_counts > 0)[:, None]
        predictions = np.array(model.languages, object)[probs.argmax(axis=1)]
        predictions[letter_counts == 0] = UNDETERMINED
        return [
            predictions.tolist(),
            probs.max(axis=1).clip(0, 1),
            probs.sum(axis=1).clip(0, 1),
        ]

    added_schema = "lang_pred string, score double, familiarity double"
    return with_computed_columns(
        cast_to_string(documents, text), [text], added_schema, lambda: predict_batch
    )


def _stratified_sample(
    df: DataFrame, max_texts: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample distinct full texts per language, adding their hash (``draw``) and rank (``place``)."""
    df = df.withColumn("draw", xxhash64("text", lit(seed)))
    language_stats = df.groupBy("language").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    language_stats = scratch.write(language_stats)
    n_languages = language_stats.count()
    if n_languages > max_texts:
        raise ValueError(
            f"There are {n_languages} languages; max_texts must be at least that."
        )
    quota = max_texts // max(n_languages, 1)
    # Downsample first to avoid skew: a large language would send all its rows to one ranking task.
    stride = greatest(floor(col("texts") / quota), lit(1))
    is_sampled = pmod("draw", stride) == pmod("least", stride)
    sampled = (
        df.join(broadcast(language_stats), "language")
        .where(is_sampled)
        .select(*df.columns)
    )
    return scratch.write(
        get_top_n_per_group(sampled.distinct(), ["language"], ["draw"], quota)
    )


def _sample_chunks(sample: DataFrame, chunks_per_language: int) -> pa.Table:
    """Sample chunks at random byte offsets, spreading each language's quota across its texts."""
    chunks_per_text = ceil(
        chunks_per_language / count("*").over(Window.partitionBy("language"))
    ).cast("int")

    def extract_chunks(text_bytes):
        def extract_chunk(chunk_number):
            start = pmod(xxhash64("draw", chunk_number), length(text_bytes)) + 1
            return substring(text_bytes, start.cast("int"), CHUNK_BYTES)

        return transform(sequence(lit(1), "each"), extract_chunk)

    # Bind the text as a lambda argument so that it is cast to binary once, not once per chunk.
    chunks = transform(array(col("text").cast("binary")), extract_chunks)[0]
    chunks_df = sample.withColumn("each", chunks_per_text).select(
        "language", explode(chunks).alias("stretch")
    )
    return chunks_df.toArrow().sort_by(
        [("language", "ascending"), ("stretch", "ascending")]
    )


def _stretches(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-length chunks; return them and each chunk's text index."""
    chunk_counts = -(-texts.lengths // CHUNK_BYTES)
    symbols = np.full(chunk_counts.sum() * CHUNK_BYTES, gru.PADDING, np.int16)
    symbols[
        concat_ranges(
            lengths_to_offsets(chunk_counts)[:-1] * CHUNK_BYTES, texts.lengths
        )
    ] = texts.values
    return symbols.reshape(-1, CHUNK_BYTES), np.repeat(
        np.arange(texts.rows), chunk_counts
    )


def _iter_training_batches(
    chunks: np.ndarray, labels: np.ndarray, languages: tuple, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield shuffled batches, each augmented with gibberish generated from its own chunks."""
    order = rng.permutation(len(labels))
    gibberish_labels = np.full(_GIBBERISH_BATCH_SIZE, len(languages))
    for start in range(0, len(order) - _TRAINING_BATCH_SIZE + 1, _TRAINING_BATCH_SIZE):
        indices = order[start : start + _TRAINING_BATCH_SIZE]
        gibberish = [
            generate_gibberish(chunk, rng)
            for chunk in chunks[indices[:_GIBBERISH_BATCH_SIZE]]
        ]
        symbols = np.concatenate([chunks[indices], gibberish]).T.astype(
            np.intp, order="C"
        )
        yield symbols, np.concatenate([labels[indices], gibberish_labels])

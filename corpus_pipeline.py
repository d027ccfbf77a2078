"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. ``run`` materializes each result to shared storage, so downstream stages never recompute
upstream ones. Every stage returns an empty DataFrame for empty input and accepts extra columns
with any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tapewire.llm import chosen_path, jobs, language_id, substring_dedup, toxicity
from tapewire.llm.frames import create_persistent_scratch, passing_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are kept, long texts are scored in full, and duplicate rows are either all
    kept or all dropped.
    """
    model = toxicity.train(docs, jobs.read(spark, sf_dir, "labels"))
    scored_df = toxicity.score(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(
        scored_df.where(col("score") < jobs.TOXICITY_THRESHOLD), docs
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus languages.

    The model is trained on ``lang``, but each row is classified only by its full, untruncated text,
    so duplicate rows get the same result. The threshold is calibrated on held-out texts to drop
    fewer than 0.5% of texts in a known language. Texts that mix known languages are kept. If no row
    has a language label, every text that contains a letter is kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    identified_df = language_id.identify_language(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(
        identified_df.where(col("familiarity") > model.least_familiarity), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near-duplicates.

    Texts without words are never near-duplicates. Distinct texts with the same or a null ``doc_id``
    are all kept. Exact duplicate rows are reduced to one.
    """
    return chosen_path.deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop texts with no words left.

    ``n_chars`` is updated to match. Texts with nothing to remove, including null and empty ones,
    are unchanged. Long texts are searched in full. Duplicate rows of 20 or more words count as
    repeated passages, so only one is kept; shorter duplicates are all kept.
    """
    size_kwargs = jobs.get_size_kwargs(spark, "block_bytes")
    deduped_df = substring_dedup.remove_repeated_passages(
        _pack_extra_columns(docs), **size_kwargs
    )
    is_changed = col("n_removed") > 0
    retained_df = deduped_df.where(~is_changed | (col("n_removed") < col("n_words")))
    overrides = {"text": col("kept_text")}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(is_changed, length).otherwise(col("row.n_chars"))
    return _unpack_extra_columns(retained_df, docs, **overrides)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their token IDs.

    A null or empty text yields only the end-of-text token, long texts are split into as many chunks
    as needed, and duplicate rows are each packed separately.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final stage's output is kept on disk."""
    docs = jobs.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with passing_scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
        return create_persistent_scratch(spark).write(final_stage(spark, docs, sf_dir))


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unpack_extra_columns(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the original columns of ``docs``, replacing any given in ``overrides``."""
    column_exprs = {"text": col("text"), **overrides}
    return rows.select(
        *(column_exprs.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )

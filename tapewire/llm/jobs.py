"""Jobs that run the corpus operators with production parameters on a data directory.

The directory contains the tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). The chat reports take a
DataFrame instead. Jobs return digests rather than full texts; call an operator to get the texts.

To tune for larger executors, set ``spark.corpus.block_bytes`` (block size for passage
deduplication) and ``spark.corpus.shard_size`` (shard size for vector search) in the Spark config.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    translate,
    trim,
)

from tapewire.llm import (
    bpe,
    chat_format,
    chat_layouts,
    chosen_path,
    language_id,
    lexical_search,
    licenses,
    nearest_neighbours,
    packing,
    prefix_trie,
    substring_dedup,
    suffix_dedup,
    threshold_search,
    toxicity,
)
from tapewire.llm.frames import create_persistent_scratch
from tapewire.llm.id_digests import EMPTY_DIGEST, compute_id_digests
from tapewire.llm.vocabulary import Vocabulary, get_tokenizer_path
from tapewire.sources.landed import get_table_path

# Documents with at least this probability are classified as toxic.
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table)).select(*(columns or "*"))


def get_size_kwargs(spark: SparkSession, setting: str) -> dict[str, int]:
    """Return ``spark.corpus.<setting>`` as operator kwargs, or an empty dict if it is unset."""
    value = spark.conf.get(f"spark.corpus.{setting}", None)
    return {} if value is None else {setting: int(value)}


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences; return each segment's position and token id CRC."""
    segments = pack_documents(_texts(spark, data_dir), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain documents into sequences, splitting them to fill gaps of 8 tokens or more.

    Plain documents can be split anywhere, all their tokens count towards the loss, and a sequence
    takes as many documents as fit, however short. The segment and loss limits, which matter for
    instruction data, are therefore effectively disabled.
    """
    limits = packing.SequenceLimits(tokens=1024, segments=1024, loss_tokens=1024)
    vocabulary = Vocabulary.from_tokenizer_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.pack_sequences(documents, vocabulary, limits, end_id=0, min_cut=8)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document, and which match its entire text."""
    return licenses.detect_licenses(_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of its ids and bytes."""
    vocabulary = Vocabulary.from_ranks(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return word counts and a digest of the remaining words."""
    texts = _texts(spark, data_dir)
    size_kwargs = get_size_kwargs(spark, "block_bytes")
    deduped = substring_dedup.remove_repeated_passages(texts, window=20, **size_kwargs)
    spaced_text = translate(coalesce("kept_text", lit("")), "\t\n\x0b\x0c\r", " " * 5)
    words = trim(regexp_replace(spaced_text, "  +", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in an earlier document; return counts and a digest of the rest."""
    texts = _texts(spark, data_dir)
    size_kwargs = get_size_kwargs(spark, "block_bytes")
    deduped = suffix_dedup.remove_repeated_bytes(texts, length=50, **size_kwargs)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly similar documents.

    Two documents are similar if their five-word shingle sets have Jaccard similarity 0.8 or more.
    """
    return chosen_path.cluster_near_duplicates(_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_held_out = _fold_id(4) == 2
    model = language_id.train(documents.where(~is_held_out))
    predictions = language_id.identify_language(documents.drop("lang"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    documents = _texts(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    model = toxicity.train(
        documents, read(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours by cosine for every fiftieth embedding."""
    embeddings, queries = _load_embeddings_and_queries(spark, data_dir)
    index = nearest_neighbours.build_index(
        embeddings, **get_size_kwargs(spark, "shard_size")
    )
    return nearest_neighbours.search(index, queries, k=5)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by quantised inner product for every 50th embedding."""
    embeddings, queries = _load_embeddings_and_queries(spark, data_dir)
    size_kwargs = get_size_kwargs(spark, "shard_size")
    return threshold_search.top_inner_products(
        embeddings, queries, k=5, scale=256, **size_kwargs
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty documents by BM25 score for each benchmark item."""
    index = lexical_search.build_index(_texts(spark, data_dir))
    return lexical_search.search(index, read(spark, data_dir, "benchmark"), k=20)


def chat_format_report(records: DataFrame) -> DataFrame:
    """Format and store chat records (conv_id, position, record) of any known layout; report on them.

    The report is computed only from the stored texts: their re-parsed turns and the text covered by
    their loss masks. This verifies that the template and its escaping are lossless.
    """
    template = chat_format.ChatTemplate()
    turns = chat_layouts.explode_turns(
        chat_layouts.normalize_records(records, order="position")
    )
    stored = create_persistent_scratch(records.sparkSession).write(
        chat_format.apply_chat_template(turns, template)
    )
    formatted = col("formatted")
    parsed = stored.withColumns(
        {
            "turns": template.turns_of(formatted),
            "trained": template.trained_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        _sha256(col("trained")).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations ending there."""
    nodes, end_nodes = prefix_trie.build(turns, conversations)
    return nodes.join(
        compute_id_digests(end_nodes, "node_id", "conv_id"), "node_id", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("digest", lit(EMPTY_DIGEST)).alias("ends_sha256"),
    )


def _load_embeddings_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return embeddings, embeddings.where(col("vec_id") % 50 == 0)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)

"""License detection by hashing canonicalized text.

Text is lowercased and stripped of copyright statements, holder names, punctuation and whitespace,
and equivalent spellings are normalized, broadly following the SPDX matching guidelines. The digest
of the result is hash-joined to the digests of known licenses. Matching is therefore exact rather
than fuzzy: a license with one modified clause is not detected.

Candidates are spans of whole lines that share a prefix and suffix with a known license, so a
license is detected in a source header or among other notices as well as on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode_outer,
    format_string,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from tapewire.functions.strict_json import with_pushdown_barrier
from tapewire.llm.frames import create_persistent_scratch
from tapewire.llm.known_licenses import get_known_licenses

# Spelling variants and their canonical forms, after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that indicate license terms and therefore cannot be part of a holder name.
LICENSE_TERM_WORDS = (
    "all",
    "are",
    "available",
    "commercial",
    "distributed",
    "except",
    "fee",
    "forbidden",
    "is",
    "licenced",
    "licensed",
    "must",
    "no",
    "non",
    "noncommercial",
    "not",
    "only",
    "permission",
    "prohibited",
    "proprietary",
    "redistribution",
    "released",
    "shall",
    "spdx",
    "this",
    "unless",
    "use",
)
# A period after one of these abbreviations, or after an initial, does not end a holder name.
ABBREVIATIONS = ("co", "dr", "mr", "mrs", "ms", "prof", "pty", "st")
# Words used in generic references to the copyright holder.
HOLDER_WORDS = (
    "above",
    "and",
    "author",
    "authors",
    "contributor",
    "contributors",
    "copyright",
    "holder",
    "holders",
    "its",
    "or",
    "owner",
    "owners",
    "regents",
    "the",
)
# The text before and after each position where a license names its copyright holder.
HOLDER_CONTEXTS = (
    ("neitherthenameof", "northenamesof"),
    ("thissoftwareisprovidedby", "asisandany"),
    ("innoeventshall", "beliablefor"),
)

# Require a year or symbol so that "copyright notice" and a clause labeled "(c)" are preserved.
# The holder name ends at the end of the sentence or line, or before a license term word.
_COPYRIGHT_PREFIX_PATTERN = (
    r"(?:copyright[ :]*+(?:©|\(c\)|(?=\d{4}|[<\[{]))|©|\(c\) *+(?=\d{4}))"
)
_NAME_CONTINUATION_PATTERN = r"\s++(?:and\b|[&<(])"
_SENTENCE_END_PATTERN = rf"(?:;|(?<!\b(?:\p{{L}}|{'|'.join(ABBREVIATIONS)}))\.(?!{_NAME_CONTINUATION_PATTERN}))\s"
_HOLDER_NAME_PATTERN = (
    rf"(?:(?!{_SENTENCE_END_PATTERN}|[ (](?:{'|'.join(LICENSE_TERM_WORDS)})\b)[^\n])*+"
)
_COPYRIGHT_STATEMENT_PATTERN = rf"(?U){_COPYRIGHT_PREFIX_PATTERN}({_HOLDER_NAME_PATTERN})(?:[^\p{{L}}\p{{N}}]*+all rights reserved)?"
_NON_WORD_PATTERN = r"[^a-z\n\p{L}\p{N}]++"

# Length of the prefix and suffix anchors used to select candidate spans. Twice as many characters
# are read to compute them, because spelling normalization shifts character positions.
_ANCHOR_LENGTH = 16
_PREFIX_BUCKETS = 2**16
_MOST_BROADCAST_DIGESTS = 200_000


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a license catalogue from a folder with one ``<identifier>.txt`` file per license."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    license_id = regexp_replace(file_name, r"\.txt$", "")
    return files_df.select(license_id.alias("license_id"), col("value").alias("text"))


def detect_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``licenses`` found in each key's text and those matching its ``whole_text``.

    Both columns are sorted arrays of identifiers. Only ``whole_text`` guarantees that no extra
    terms were added. Where a license names its holder, only a generic phrase or a holder from the
    document's own copyright statements is accepted, regardless of length. The catalogue has
    ``license_id`` and ``text`` columns and defaults to the built-in notices and short licenses. It
    is broadcast if it has few enough digests; otherwise a shuffle join is used. Full document text
    is never shuffled.

    Null, empty or punctuation-only text matches nothing, and long text is not truncated. If a text
    has several identifiers, all are listed. Rows with the same key, including null, are aggregated
    into one row with the union of their licenses. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = documents.sparkSession
    if catalogue is None:
        catalogue = spark.createDataFrame(
            get_known_licenses(), "license_id string, text string"
        )
    fingerprints_df = create_persistent_scratch(spark).write(
        _fingerprint_catalogue(catalogue)
    )
    should_broadcast = fingerprints_df.count() <= _MOST_BROADCAST_DIGESTS

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if should_broadcast else df

    anchors_df = fingerprints_df.groupBy("opening", "closing").agg(
        F.max("closings").alias("closings")
    )
    canonical_df = _canonicalize(
        documents.select(col(key).alias("key"), col(text).alias("text"))
    )
    spans_df = _candidate_spans(
        _windows(canonical_df, fingerprints_df).join(
            maybe_broadcast(anchors_df), "opening"
        )
    )
    if not fingerprints_df.where(col("size") < _ANCHOR_LENGTH).isEmpty():
        spans_df = spans_df.unionByName(_short_candidate_spans(canonical_df))
    digests_df = spans_df.select(
        "key",
        "is_whole",
        sha2(_normalize_for_digest("run", "holders"), 256).alias("digest"),
    )
    matches_df = digests_df.join(
        maybe_broadcast(fingerprints_df.select("digest", "license_id")), "digest"
    )

    all_keys_df = documents.select(col(key).alias("key"))
    combined_df = all_keys_df.unionByName(
        matches_df.drop("digest"), allowMissingColumns=True
    )
    whole_text_license = when(col("is_whole"), col("license_id"))
    return combined_df.groupBy(col("key").alias(key)).agg(
        sort_array(collect_set("license_id")).alias("licenses"),
        sort_array(collect_set(whole_text_license)).alias("whole_text"),
    )


def _canonicalize(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``canonical`` lines and the words naming its ``holders``."""
    lowercased = lower(col("text").cast("string"))
    without_copyright = replace(
        regexp_replace(lowercased, _COPYRIGHT_STATEMENT_PATTERN, ""),
        lit("&"),
        lit("and"),
    )
    rows = with_pushdown_barrier(
        rows, "canonical", regexp_replace(without_copyright, _NON_WORD_PATTERN, "")
    )
    holder_names = array_join(
        regexp_extract_all(lowercased, lit(_COPYRIGHT_STATEMENT_PATTERN), 1), " "
    )
    holder_words = regexp_extract_all(holder_names, lit(r"[\p{L}\p{N}]+"), 0)
    has_disclaimer = _remove_newlines("canonical").contains(HOLDER_CONTEXTS[-1][1])
    return with_pushdown_barrier(
        rows, "holders", when(has_disclaimer, holder_words)
    ).drop("text")


def _remove_newlines(lines: Column | str) -> Column:
    return replace(lines, lit("\n"), lit(""))


def _normalize_spelling(text: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _normalize_for_digest(lines: str, holders: str) -> Column:
    """Concatenate canonical lines, remove holder names and normalize spelling for hashing."""
    # Sort descending so that the regex tries each word before any of its prefixes.
    holder_words = sort_array(array_union(holders, lit(list(HOLDER_WORDS))), asc=False)
    pattern_template = "|".join(
        f"(?<={before})(?:(?!{after})(?:%1$s))++(?={after})"
        for before, after in HOLDER_CONTEXTS
    )
    text = _remove_newlines(lines)
    without_holders = regexp_replace(
        text, format_string(pattern_template, array_join(holder_words, "|")), lit("")
    )
    return _normalize_spelling(when(isnull(holders), text).otherwise(without_holders))


def _fingerprint_catalogue(catalogue: DataFrame) -> DataFrame:
    """Compute each license's digest, length, prefix, suffix and number of suffix occurrences."""
    normalized_df = _canonicalize(catalogue.select("license_id", "text").dropna())
    normalized_df = with_pushdown_barrier(
        normalized_df, "plain", _normalize_for_digest("canonical", "holders")
    ).where("plain != ''")
    suffix = right("plain", lit(_ANCHOR_LENGTH))
    return normalized_df.select(
        "license_id",
        sha2("plain", 256).alias("digest"),
        length("plain").alias("size"),
        left("plain", lit(_ANCHOR_LENGTH)).alias("opening"),
        suffix.alias("closing"),
        regexp_count("plain", format_string("(?=%s)", suffix)).alias("closings"),
    ).distinct()


def _line_prefixes(lines: Column | str) -> Column:
    """Return the prefix starting at each non-empty line, reading across and dropping newlines."""
    lookahead_pattern = rf"(?md)^(?=((?:[^\n]\n*+){{1,{2 * _ANCHOR_LENGTH}}}+))"
    return transform(
        regexp_extract_all(lines, lit(lookahead_pattern), 1), _remove_newlines
    )


def _windows(canonical_df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Return one row per line that may start a license, with the text ``window`` it could span."""

    def hash_bucket(prefix: Column | str) -> Column:
        return pmod(F.hash(prefix), lit(_PREFIX_BUCKETS))

    max_sizes = dict(
        fingerprints_df.groupBy(hash_bucket("opening")).agg(F.max("size")).collect()
    ) or {-1: 0}
    max_size_map = create_map(
        *(lit(value) for pair in max_sizes.items() for value in pair)
    )

    def build_start(prefix: Column, line_index: Column) -> Column:
        return struct(
            left(_normalize_spelling(prefix), lit(_ANCHOR_LENGTH)).alias("opening"),
            line_index.alias("at"),
        )

    def add_window(start: Column) -> Column:
        holders_length = length(concat_ws("\n", "holders"))
        max_length = 2 * (
            max_size_map[hash_bucket(start.opening)]
            + len(HOLDER_CONTEXTS) * holders_length
        )
        following_text = concat_ws(
            "\n", F.slice("lines", start.at + 1, max_length), lit("")
        )
        remaining_lines = size("lines") - start.at
        return start.withField("window", left(following_text, max_length)).withField(
            "lines_left", remaining_lines
        )

    starts = transform(_line_prefixes("canonical"), build_start)
    starts = F.filter(
        starts, lambda start: hash_bucket(start.opening).isin(list(max_sizes))
    )
    candidates_df = with_pushdown_barrier(canonical_df, "starts", starts).where(
        size("starts") > 0
    )
    candidates_df = with_pushdown_barrier(
        candidates_df, "lines", array_remove(split("canonical", "\n"), "")
    )
    return candidates_df.select(
        "key", "holders", inline_outer(transform("starts", add_window))
    )


def _candidate_spans(windows_df: DataFrame) -> DataFrame:
    """Return spans from each window's start to a line ending in a license's ``closing`` suffix."""
    # The window's last line may be truncated, so append a period to prevent a false suffix match.
    reversed_suffixes = reverse(_line_prefixes(reverse(concat("window", lit(".")))))

    def match_end_line(reversed_suffix: Column, line_index: Column) -> Column:
        return when(
            _normalize_spelling(reverse(reversed_suffix)).endswith(col("closing")),
            line_index + 1,
        )

    end_lines = F.slice(
        array_compact(transform(reversed_suffixes, match_end_line)), 1, col("closings")
    )
    spans_df = windows_df.withColumn("end", explode_outer(end_lines)).dropna(
        subset="end"
    )
    span_text = array_join(F.slice(split("window", "\n"), 1, col("end")), "")
    is_whole = (col("at") == 0) & (col("end") == col("lines_left"))
    return spans_df.select(
        "key", "holders", span_text.alias("run"), is_whole.alias("is_whole")
    )


def _short_candidate_spans(canonical_df: DataFrame) -> DataFrame:
    """Return the texts, paragraphs and lines that could match a license shorter than an anchor."""
    lines, paragraphs = (split("canonical", separator) for separator in ("\n", "\n\n"))
    spans = posexplode(concat(array("canonical"), paragraphs, lines)).alias("at", "run")
    short_spans_df = canonical_df.select("key", "holders", spans).where(
        length(_remove_newlines("run")) < 2 * _ANCHOR_LENGTH
    )
    return short_spans_df.select(
        "key", "holders", "run", (col("at") == 0).alias("is_whole")
    )

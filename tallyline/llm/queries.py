"""Queries that run each corpus operator with production settings on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import mixing, quality
from tallyline.llm.exact_dedup import exact_duplicates
from tallyline.llm.licenses import scan_licenses
from tallyline.llm.line_dedup import deduplicate_lines
from tallyline.llm.packing import bucket_sequences, tokenize_and_split
from tallyline.llm.personal_data import DISCOVERED_KIND, SEED_RULES, find_personal_data
from tallyline.llm.simhash import find_near_duplicate_groups
from tallyline.llm.text import null_to_empty, words
from tallyline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyline.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tallyline.operators.columns import computed_once
from tallyline.sources.files import table_path
from tallyline.storage import materialise

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Matches whole script, style and nav elements, HTML comments, and all other tags.
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style|nav)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)

# DuckDB reference queries for the two results that SQL can fully express. Used only by tests.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(plain) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY plain ORDER BY code_points DESC, doc_id)
"""

TEXTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS lost
    FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT lost), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into training sequences and return each with a checksum of its token ids."""
    pieces = build_token_pieces(read_corpus_table(spark, data_dir, "documents"))
    return bucket_sequences(pieces.drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, label_pages(pages), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic passages."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "p_value",
        _format_structs(F.col("passages"), "start", "end").alias("passages"),
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    documents = read_corpus_table(spark, data_dir, "documents")
    topic = mixing.infer_keyword_topic("text").alias("topic")
    token_count = F.size(words("text")).cast("bigint").alias("n_tokens")
    features = materialise(
        documents.select("doc_id", "source", "lang", topic, token_count), "topics"
    )
    sampled = mixing.draw_copy_counts(
        features, mixing.fit_mixture(features, build_corpus_margins("topic"))
    )
    is_kept = (F.col("copies") > 0).alias("kept")
    return sampled.select(
        *features.columns, F.col("rate").alias("probability"), is_kept
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, with at most 5% false rejections per language."""
    metrics = quality.compute_quality_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    cutoffs = quality.certify_cutoffs(
        metrics, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["stratum", "rule", "severity", "cutoff"]
    flagged = quality.apply_cutoffs(metrics, materialise(cutoffs, "cutoffs"))
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document, including discovered identifiers."""
    detected = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return detected.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in SEED_RULES),
        F.sha2(_format_structs(seed_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in its last document, and hash the cleaned text."""
    cleaned = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), keep="last"
    )
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the matching sentences."""
    findings = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    array_cols = ("licenses", "sentence_ids")
    return findings.withColumns({name: F.array_join(name, ",") for name in array_cols})


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split, which is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir`` that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most 2048 tokens, each with an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        documents, tokenizer_file, END_OF_DOCUMENT, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def build_corpus_margins(topic: str) -> list[mixing.Margin]:
    """Build target marginals, smoothing source strongly and language and ``topic`` mildly."""
    exponents = {"source": 0.5, "lang": 0.7, topic: 0.7}
    return [
        mixing.Margin(column, exponent=exponent)
        for column, exponent in exponents.items()
    ]


def label_pages(pages: DataFrame) -> DataFrame:
    """Label each ``url`` as ``bad`` if its visible text violates any quality rule's limit.

    This is a proxy for human ratings. Pages with too few words to assess get a null label.
    """
    visible_text = F.regexp_replace(null_to_empty("html"), _MARKUP_PATTERN, " ")
    visible_text = F.regexp_replace(
        F.replace(visible_text, F.lit("&amp;"), F.lit("&")), r"&#?\w{1,8};", " "
    )
    page_stats = pages.select("url", visible_text.alias("text"))
    page_stats = computed_once(page_stats, ["text"]).select(
        "url", quality.text_counts("text").alias("n")
    )
    page_stats = computed_once(page_stats, ["n"]).select("url", "n.*")
    is_bad = F.when(
        F.col("n_words") >= quality.MIN_WORDS, quality.worst_rule()["severity"] > 1
    )
    return page_stats.select("url", is_bad.alias("bad"))


def _format_structs(items: Column, *fields: str) -> Column:
    """Format an array of structs as text, joining ``fields`` with colons and items with commas."""
    formatted = F.transform(
        items, lambda item: F.concat_ws(":", *(item[name] for name in fields))
    )
    return F.array_join(formatted, ",")

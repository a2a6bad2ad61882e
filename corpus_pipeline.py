"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns. All stages accept null and empty texts,
null IDs, duplicate rows and empty tables; see each stage's docstring for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.joins import unique_column_name
from tallyline.llm.line_dedup import drop_repeated_lines
from tallyline.llm.mixing import fit_mixture, infer_keyword_topic, sample_mixture
from tallyline.llm.packing import bucket_sequences
from tallyline.llm.queries import (
    build_corpus_margins,
    build_token_pieces,
    train_toxicity_model,
)
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.llm.text import words
from tallyline.llm.toxicity import drop_toxic_documents
from tallyline.storage import materialise


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on labelled data in ``sf_dir``; keep empty texts."""
    return drop_toxic_documents(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequently repeated line only in its last document, and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty.
    """
    deduped_df = drop_repeated_lines(docs, keep="last")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the words without replacement, rebalancing sources, languages and topics.

    A null source, language or topic is its own category. Categories with no words are dropped.
    """
    topic_col = unique_column_name(docs, "topic")
    tokens_col = unique_column_name(docs, "n_tokens")
    annotated_df = docs.withColumns(
        {topic_col: infer_keyword_topic("text"), tokens_col: F.size(words("text"))}
    )
    mixture = fit_mixture(annotated_df, build_corpus_margins(topic_col), tokens_col)
    return sample_mixture(annotated_df, mixture).drop(topic_col, tokens_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences of token ``ids``. An empty text yields only the end token."""
    return bucket_sequences(build_token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "document Document_ fingerprint hashes hash key line dropped score verdict toxic weight value "
    "name position rule start end length ids rate copies cell topic n_tokens kept place stratum "
    "counts spans rules host path bad _key _salt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate random multiline text. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ba ko mi ru ten sal vor un di pe lä zé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def edge_case_texts() -> list[tuple[int, str | None]]:
    """Return null, empty, blank, short, non-ASCII, very long and duplicate texts with unique IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "a",
        "A b",
        "a b c",
        "É İ ß 😀\u00a0x\u2028y",
    ]
    texts += [
        "日本語のテキスト\x00です",
        "x" * 70_000,
        "echo " * 20_000,
        generate_prose(1, 30_000),
    ]
    texts += [
        generate_prose(2),
        generate_prose(2),
        generate_prose(2).replace(" ", "  "),
        generate_prose(2).upper(),
    ]
    return [(2**40 - 7 * index, text) for index, text in enumerate(texts)] + [
        (-5, generate_prose(3))
    ]


def make_texts_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(frame(spark, rows, TEXT_SCHEMA).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_data_dir(path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the directory layout that the built-in queries expect."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)

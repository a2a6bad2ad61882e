"""Data directory fixtures for the corpus queries."""

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    write_data_dir,
    edge_case_texts,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import frame

_LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
_PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="session")
def corpus(sample_dir) -> list[tuple]:
    """Return ``(doc_id, text)`` for the sample documents and the edge cases."""
    return (
        read_sample_rows(sample_dir, "documents", "doc_id", "text") + edge_case_texts()
    )


@pytest.fixture(scope="session")
def corpus_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write ``corpus``, with conflicting columns, and the sample labels to a data directory."""
    edge_cases = frame(
        spark, [(*row, None, None, None) for row in edge_case_texts()], DOCUMENT_SCHEMA
    )
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").unionByName(
        edge_cases
    )
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        documents=with_conflicting_columns(documents).repartition(4),
        labels=spark.read.parquet(f"{sample_dir}/labels.parquet"),
    )


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    """Write tables with duplicate rows and IDs, and with nulls in every column, including IDs."""
    rows = [
        (1, generate_prose(1), "en", "web", 5),
        (None, generate_prose(2), "en", None, 5),
        (None,) * 5,
    ]
    documents = frame(
        spark,
        [*rows, *rows, (1, generate_prose(3), None, "web", None)],
        DOCUMENT_SCHEMA,
    )
    labels = [(1, 1, 0), (1, 0, 1), (None, 1, 1), (2, None, None)]
    pages = [
        (1, "http://a.example/", f"<p>{generate_prose(1)}"),
        (None, None, None),
        (2, "", "<script"),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("unruly"),
        documents=with_conflicting_columns(documents),
        labels=frame(spark, labels, _LABEL_SCHEMA),
        pages=with_conflicting_columns(
            frame(spark, [*pages, *pages, (1, "ftp://b", "")], _PAGE_SCHEMA)
        ),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": _LABEL_SCHEMA,
        "pages": _PAGE_SCHEMA,
    }
    tables = {name: frame(spark, [], schema) for name, schema in schemas.items()}
    return write_data_dir(tmp_path_factory.mktemp("empty"), **tables)

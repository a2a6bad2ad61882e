"""Integration tests that pass each pipeline stage's output to the next stage."""

import numpy as np
import pytest

import corpus_pipeline
from tallyline.storage import materialise
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import encode_texts, vocabulary
from tests.llm.test_simhash import find_close_pairs, find_components, simhash


def test_pipeline_stages_end_to_end(spark, corpus, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    texts_by_stage = [dict(corpus)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
        rows = docs.collect()
        texts_by_stage.append({row.doc_id: row.text for row in rows})
        assert len(rows) == len(texts_by_stage[-1])
    original, non_toxic, line_deduped, near_deduped, mixed = texts_by_stage

    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet").drop("quality").collect()
    )
    assert non_toxic.items() <= original.items()
    assert (
        np.mean([(doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()])
        > 0.96
    )

    expected = {
        doc_id: text
        for doc_id, _, _, text in reference_line_dedup(non_toxic.items(), max)
    }
    assert {doc_id: text or "" for doc_id, text in line_deduped.items()} == expected
    assert all(
        row.n_chars == (row.text and len(row.text) or row.n_chars) for row in rows
    )

    min_id_by_hash = {
        simhash(line_deduped[doc_id]): doc_id
        for doc_id in sorted(line_deduped, reverse=True)
    }
    canonical_ids = {
        min(map(min_id_by_hash.get, component))
        for component in find_components(
            min_id_by_hash, find_close_pairs(list(min_id_by_hash), 3)
        )
    }
    assert near_deduped == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}

    assert (
        mixed.items() <= near_deduped.items()
        and 0.45 < len(mixed) / len(near_deduped) < 0.75
    )

    packed = dict.fromkeys(mixed, b"")
    for chunk in sorted(
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir).collect()
    ):
        packed[chunk.doc_id] += chunk.ids
    token_ids = [np.frombuffer(ids, "<u4").tolist() for ids in packed.values()]
    assert token_ids == encode_texts(vocabulary(), list(mixed.values()))


@pytest.mark.parametrize(
    "folder, most_documents", [("empty_dir", 0), ("unruly_dir", 4)]
)
def test_pipeline_handles_empty_and_edge_case_tables(
    spark, request, folder, most_documents
):
    sequences = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert sequences.filter("start = 0").count() <= most_documents

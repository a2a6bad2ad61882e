"""Tests for sequence packing: concatenated chunks reproduce the tokenizer's IDs exactly."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm.packing import bucket_sequences, tokenize_and_split
from tallyline.llm.queries import TOKENIZER_FILE, packed_sequences
from tallyline.llm.token_ids import TextEncoder, WordEncoder
from tests.llm.corpus import edge_case_texts, generate_prose, make_texts_df
from tests.support import assert_same_rows


def vocabulary(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_query_splits_documents_into_power_of_two_chunks(spark, corpus, corpus_dir):
    expected = []
    for (doc_id, _), ids in zip(
        corpus, encode_texts(vocabulary(), [text for _, text in corpus])
    ):
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            checksum = zlib.crc32(
                np.array(ids[start : start + length], "<u4").tobytes()
            )
            expected.append((doc_id, start, length, checksum, len(ids)))
            start += length
    chunks = packed_sequences(spark, corpus_dir).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
    assert {chunk.offset for chunk in chunks} == {0}


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip(spark, name, by_word):
    rows = edge_case_texts()
    chunks = tokenize_and_split(
        make_texts_df(spark, rows), vocabulary(name), 1, 256, by_word
    )
    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks.collect()):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert [ids_by_doc[doc_id] for doc_id, _ in rows] == encode_texts(
        vocabulary(name), [t for _, t in rows]
    )


def test_batches_have_uniform_length_regardless_of_partitioning(spark):
    rows = [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(150)]
    rows += [(None, "no id"), (None, "no id"), (3, generate_prose(3, 3))]
    chunks = tokenize_and_split(
        make_texts_df(spark, rows), vocabulary(), 1, 64, by_word=True
    ).drop("ids")
    sequences = sorted(
        bucket_sequences(chunks, 128).collect(), key=lambda row: row.sequence_id
    )
    assert_same_rows(bucket_sequences(chunks.repartition(7), 128), sequences)

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [row.length for row in sequences] == sorted(
        (r.length for r in sequences), reverse=True
    )
    batches = Counter((row.batch_id, row.length) for row in sequences)
    assert [batch_id for batch_id, _ in batches] == list(range(len(batches)))
    partial_batch_lengths = [
        length for (_, length), count in batches.items() if count * length != 128
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_word_encoder_matches_text_encoder():
    tokenizer_json = Tokenizer.from_file(vocabulary()).to_str()
    text_encoder = TextEncoder(tokenizer_json)
    word_encoder = WordEncoder(tokenizer_json)
    parts = [
        "~",
        " ~ ",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "\u0301",
        "e",
        "Σ",
        "'s",
        "<|endoftext|>",
    ]
    texts = st.lists(st.one_of(st.sampled_from(parts), st.text(max_size=4))).map(
        "".join
    )

    @given(st.lists(texts, min_size=1, max_size=4))
    @settings(deadline=None, database=None, derandomize=True)
    def check(batch):
        for expected, actual in zip(
            text_encoder.encode(pa.array(batch)), word_encoder.encode(pa.array(batch))
        ):
            assert expected.tolist() == actual.tolist()

    check()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(make_texts_df(spark, []), vocabulary(), 1, max_length=1000)
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).to_str())

"""Token counts and token files agree with the `tokenizers` library."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    texts_as_rows,
    get_tokenizer_path,
)
from tests.support import sort_rows, rows
from tests.support import settings as spark_settings
from tillflow.llm import queries, token_files, tokenizing
from tillflow.llm.token_counts import count_tokens, build_bpe_encoder
from tillflow.llm.token_frames import decode_numbers, encode_numbers, read_frames

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

DOCUMENTS = [
    *(
        {"doc_id": 50 - i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)])
    ),
    *[{"doc_id": -3, "text": "twice the same"}] * 2,
    {"doc_id": None, "text": "without an id"},
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str):
    return build_bpe_encoder(tokenizing.read_tokenizer_definition(name))


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aeht' \n.") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=6,
    )
)
def test_vectorized_bpe_matches_reference_token_ids(name, texts):
    token_ids = encoder(name).ids(pa.array(texts, pa.string()))
    assert [row.tolist() for row in token_ids] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_merge_order_matches_reference_when_a_merge_enables_a_higher_priority_merge():
    tokenizer = Tokenizer(
        models.BPE({"a": 0, "b": 1, "ab": 2, "aba": 3}, [("ab", "a"), ("a", "b")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    text = "abab ababab bab a?b"
    assert (
        build_bpe_encoder(tokenizer.to_str()).ids(pa.array([text])).values.tolist()
        == tokenizer.encode(text).ids
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 60)
    small_cache_encoder = build_bpe_encoder(
        tokenizing.read_tokenizer_definition(WORD_BPE)
    )
    for text in (random_text(1, 50), random_text(2, 50), random_text(1, 90)):
        assert small_cache_encoder.ids(
            pa.array([text])
        ).values.tolist() == reference_token_ids(text)


def test_token_counts_cover_all_edge_case_rows(spark, make_corpus):
    expected_counts = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(reference_token_ids(row["text"])),
        )
        for row in DOCUMENTS
    ]
    result = queries.token_counts(spark, make_corpus(documents=DOCUMENTS))
    assert rows(result) == sort_rows((*row, row[-1] > 2048) for row in expected_counts)


def test_unsupported_tokenizer_type_is_rejected(make_documents, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="WordLevel"):
        count_tokens(make_documents([]), str(tmp_path / "words.json"))


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_variable_byte_encoding_uses_minimal_bytes_and_round_trips(numbers):
    control, data = encode_numbers(np.array(numbers, np.uint32))
    assert (len(control), len(data)) == (
        -(-len(numbers) // 4),
        sum(max(1, -(-n.bit_length() // 8)) for n in numbers),
    )
    assert decode_numbers(control, data, len(numbers)).tolist() == numbers


def test_many_small_files_are_read_back_in_doc_id_order(
    spark, make_corpus, out, monkeypatch
):
    monkeypatch.setattr(token_files, "FRAMES_PER_FILE", 1)
    small_files_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, small_files_conf):
        result = rows(queries.token_files(spark, make_corpus(documents=DOCUMENTS), out))

    encoded = sort_rows(
        (row["doc_id"], [*reference_token_ids(row["text"]), 2]) for row in DOCUMENTS
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert result == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded, offsets, strict=False)
    ]

    manifest = json.loads(Path(out, "manifest.json").read_text())
    stream = [n for _, ids in encoded for n in ids]
    frequencies = Counter(stream)
    assert manifest["ids_by_rank"] == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    contents = [
        Path(out, "tokens", file["name"]).read_bytes() for file in manifest["files"]
    ]
    ranks = np.concatenate(
        [frame.ranks().values for content in contents for frame in read_frames(content)]
    )
    assert np.take(manifest["ids_by_rank"], ranks).tolist() == stream
    assert len(contents) == len(DOCUMENTS) and sum(map(len, contents)) < 1.5 * len(
        stream
    )
    with pytest.raises(ValueError):
        list(read_frames(max(contents, key=len)[:-9]))


def test_whitespace_preserving_tokenizer_round_trips_text(spark, make_corpus, out):
    texts = ["two  spaces\n\n and lines ", "", "😀 世界"]
    queries.token_files(
        spark,
        make_corpus(documents=texts_as_rows(texts)),
        out,
        get_tokenizer_path(BYTE_BPE),
    )
    token_ids = [
        np.frombuffer(ids, "<u4")
        for _, ids in rows(token_files.read_token_files(spark, out), "doc_id", "ids")
    ]
    assert [library(BYTE_BPE).decode(ids[:-1].tolist()) for ids in token_ids] == texts

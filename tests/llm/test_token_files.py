"""Tests for parity with ``tokenizers`` and exact round trips through directly addressable codes and token files."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tarnhouse.llm import addressable_codes, queries
from tarnhouse.llm.addressable_codes import WORD_DTYPE, DirectlyAddressableCodes
from tarnhouse.llm.token_files import TokenFiles
from tarnhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, tokenizer_file
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\r\t.,!'|<#ast1ÉéßÿΣİ×÷́ \u0085 日🙂",
    "<|endoftext|>",
    "'ll",
    "The",
    " word",
]


@cache
def _load_encoder_and_tokenizer(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, end_id=0), Tokenizer.from_str(tokenizer_json)


def _get_expected_token_ids(
    text: str | None, name: str = queries.FILE_TOKENIZER
) -> list[int]:
    return [
        *_load_encoder_and_tokenizer(name)[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    token_ids, offsets = _load_encoder_and_tokenizer(name)[0].encode(
        pa.array([text.encode() for text in texts])
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [_get_expected_token_ids(text, name) for text in texts]


def test_encodes_full_text_when_normalizer_crosses_word_boundaries():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.FILE_TOKENIZER))
    tokenizer.normalizer = normalizers.Replace("new york", "nyc")
    token_ids, _ = Encoder(tokenizer.to_str(), end_id=7).encode(
        pa.array([b"in new york."])
    )
    assert token_ids.tolist() == [*tokenizer.encode("in nyc.").ids, 7]


@settings(deadline=None, database=None)
@given(st.integers(0, 32), st.integers(0, 3000), st.integers(0, 99))
def test_codes_round_trip_with_sequential_and_random_access(n_bits, n_values, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 2**n_bits, n_values) >> rng.integers(0, n_bits + 1, n_values)
    ).astype(np.uint32)
    codes = DirectlyAddressableCodes(
        np.frombuffer(addressable_codes.encode(values), WORD_DTYPE)
    )
    indices = rng.permutation(n_values)
    assert len(codes) == n_values and np.array_equal(codes.all(), values)
    assert np.array_equal(codes.at(indices), values[indices])


def test_encodes_small_values_compactly():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 50_000).astype(
        np.uint32
    )
    assert len(addressable_codes.optimal_chunk_widths(values)) > 1
    assert len(addressable_codes.encode(values)) < 1.2 * len(values)


def test_sample_tokens_round_trip_in_order(spark, sample_dir, sample_docs):
    expected, start = [], 0
    for doc_id, text in sample_docs:
        token_ids = np.array(_get_expected_token_ids(text), TOKEN_DTYPE)
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_stores_edge_cases_as_contiguous_stream_with_random_access(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, generate_text(n, n)) for n in range(100)]
    token_files = TokenFiles(spark, str(tmp_path / "with space"))
    docs_df = documents(spark, rows, "start", "variant")
    token_files.write(
        docs_df, tokenizer_file(queries.FILE_TOKENIZER), text_per_section=2000
    )
    (tmp_path / "with space" / "codes" / "left-by-a-lost-task.dac").write_bytes(
        b"half a file"
    )

    stored_rows = sorted(token_files.documents().collect(), key=lambda row: row.start)
    token_ids = [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in stored_rows]
    doc_ids = [row.doc_id for row in stored_rows]
    assert_same_rows(
        zip(doc_ids, token_ids, strict=True),
        [(doc_id, _get_expected_token_ids(text)) for doc_id, text in rows],
    )
    assert doc_ids == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()

    token_stream = [token for doc_tokens in token_ids for token in doc_tokens]
    tokens_df = token_files.tokens_at(
        spark.range(-7, len(token_stream) + 70, 7).toDF("position")
    )
    assert_same_rows(tokens_df, list(enumerate(token_stream))[::7])


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    tokenizer_path = tokenizer_file(queries.FILE_TOKENIZER)
    token_files.write(documents(spark, []), tokenizer_path)
    assert token_files.documents().count() == 0
    with pytest.raises(FileExistsError):
        token_files.write(documents(spark, [(1, "text")]), tokenizer_path)

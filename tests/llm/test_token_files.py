"""Tests for the wavelet matrix against NumPy arrays, and for token files against direct tokenizer output."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from starmart.llm import jobs, tokenizing
from starmart.llm.token_files import TokenShard, write_token_files
from starmart.llm.wavelet import BLOCK_BITS, WaveletMatrix, encode_matrix
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import read_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\0",
]
TEXT_FRAGMENTS += [
    "a",
    "the",
    "é",
    "ж",
    ".",
    ",",
    "'s",
    "'",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {jobs.TOKENIZER_NAME}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.Encoder(tokenizer_file.read_text(), 2)


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [
        (0, 1),
        (1, 1),
        (9, 2),
        (5000, 256),
        (BLOCK_BITS, 257),
        (3 * BLOCK_BITS + 5, 100_000),
    ],
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, alphabet, length).astype(np.uint32) * 3
    matrix = WaveletMatrix(encode_matrix(symbols))
    assert len(matrix) == length and (matrix.decode() == symbols).all()
    positions = rng.permutation(length)[:500]
    assert (matrix.access(positions) == symbols[positions]).all()
    for symbol in [1, *symbols[:3], *symbols[-1:]]:
        assert (
            matrix.find(symbol).tolist() == np.flatnonzero(symbols == symbol).tolist()
        )
        assert (
            matrix.count(symbol, length // 3, length // 2)
            == (symbols[length // 3 : length // 2] == symbol).sum()
        )
    with pytest.raises(IndexError):
        matrix.access(np.array([length]))


def test_skewed_symbols_compress_below_raw_bit_plane_size():
    symbols = np.random.default_rng(0).zipf(1.3, 500_000) % 50_000
    assert len(encode_matrix(symbols)) < 1.4 * len(symbols)


@settings(max_examples=500)
@given(
    some.lists(
        some.lists(some.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | some.text(max_size=20),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.by_words
    ids, lengths = encoder.encode([text.encode() for text in texts])
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(lengths))[:-1]
    ] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    definition = tokenizer_file.with_name("word_bpe_49k.json").read_text()
    ids, _ = tokenizing.Encoder(definition, 2).encode([b"Two  Words"])
    assert ids.tolist() == [
        *Tokenizer.from_str(definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids,
        2,
    ]


def test_token_files_round_trip_and_support_search(
    spark, spread_out, tmp_path, tokenizer_file, ids_of
):
    rng = Random(11)
    texts = (
        [generate_text(rng, rng.randrange(60)) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 30_000)]
    )
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    files = write_token_files(
        documents(spark, rows[::-1]), str(tmp_path / "tokens"), tokenizer_file, 2, 1000
    )
    ids = [ids_of(text) for _, text in rows]
    starts = list(accumulate(map(len, ids), initial=0))
    stored = files.with_starts(files.documents()).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored
    ] == [
        (doc_id, start, tokens) for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]

    token = ids_of(" w42")[1]
    occurrences = [
        (row[0], offset, start + offset)
        for row, start, tokens in zip(rows, starts, ids)
        for offset, token_id in enumerate(tokens)
        if token_id == token
    ]
    assert_same_rows(files.with_starts(files.occurrences(token)), occurrences)
    assert_same_rows(
        files.counts([token, 2, 50_256]),
        [(token, len(occurrences)), (2, len(rows)), (50_256, 0)],
    )

    manifest = files.manifest().orderBy("start").collect()
    first_shard = TokenShard(
        (tmp_path / "tokens" / "shards" / manifest[0].file).read_bytes()
    )
    assert len(manifest) > 4 and first_shard.document(1).tolist() == ids_of("twice")


def test_token_export_reports_metadata_for_every_document(spark, sample_dir, ids_of):
    rows = sorted(
        (row["doc_id"], np.array(ids_of(row["text"]), "<u4"))
        for row in read_rows(sample_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(jobs.token_export(spark, sample_dir), expected)

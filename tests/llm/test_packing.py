"""Test token IDs against the reference tokenizer, and sequence packing with a round trip."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import queries, tokens
from paylens.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

FRAGMENTS = [
    *"aBj'sS.,!$<|1é É\n Σİ̌\0漢",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
    "'ll",
]


def expected_token_chunks(rows, max_length):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, chunk_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def pack_and_validate(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        lengths = np.array([chunk.length for chunk in sequence])
        assert (
            np.array([lengths.sum(), len(sequence), (lengths**2).sum()])
            <= capacity.limits
        ).all()
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer_even_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    monkeypatch.setattr(tokens, "_STORED_IDS", 500)
    tokenizer_json = Path(queries.tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_matches_tokenizer()


def test_capacity_weights_determine_best_fit_sequence():
    # After packing [60] and [45, 20], the first sequence has less attention budget left and the second fewer tokens.
    lengths = np.array([60, 45, 20, 10])
    by_tokens, by_attention = (
        SequenceCapacity(100, 9, 0.38, weights) for weights in [(1, 0, 0), (0, 0, 1)]
    )
    assert pack_best_fit(lengths, by_tokens)[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, by_attention)[0].tolist() == [0, 1, 1, 0]


def test_edge_case_rows_round_trip_within_all_capacity_limits(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "a " * 255),
        (21, "a " * 256),
        *((30 + seed, generate_text(seed, seed % 9)) for seed in range(60)),
    ]
    capacity = SequenceCapacity(tokens=512, documents=4, attention=0.25)
    tokenizer_path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 1, capacity, group_pieces=300
    )
    chunks = packed_df.collect()
    assert Counter((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == Counter(
        expected_token_chunks(rows, 256)
    )
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence_id, sequence in pack_and_validate(chunks, capacity).items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected


def test_sample_corpus_packs_into_near_minimal_sequence_count(spark, data_dir):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    expected = Counter(
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_token_chunks(read_sample_rows(data_dir), 4_096)
    )
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == expected
    assert (
        len(pack_and_validate(chunks, SequenceCapacity()))
        <= math.ceil(sum(chunk.length for chunk in chunks) / 4_096) + 1
    )

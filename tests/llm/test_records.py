"""Test that token records round-trip exactly and that corrupt files are detected."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from orderloom.llm import queries, records
from tests.llm.support import EDGE_CASE_ROWS, crc_of_ids, documents, load_texts
from tests.support import sorted_rows


def test_sample_corpus_is_read_back_in_id_order(spark, shop, encode, no_broadcast):
    ids_by_doc = {
        doc_id: encode(text, 2) for doc_id, text in sorted(load_texts(shop).items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (n, start, len(ids_by_doc[n]), crc_of_ids(ids_by_doc[n]))
        for n, start in zip(ids_by_doc, offsets)
    ]
    assert sorted_rows(queries.stored_token_records(spark, shop)) == expected


def test_edge_case_rows_round_trip_in_order_and_shuffled(
    spark, vocabulary, encode, tmp_path, no_broadcast
):
    path = f"{tmp_path}/with blank"
    assert (
        len(records.write_records(documents(spark, EDGE_CASE_ROWS), vocabulary, path))
        > 1
    )
    stored = records.read_records(spark, path).collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u2").tolist()) for row in stored
    )
    assert actual == Counter(
        (doc_id, *encode(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        r[0] for r in EDGE_CASE_ROWS if r[0]
    )
    assert [row.start for row in stored[1:]] == [
        *accumulate(row.n_tokens for row in stored[:-1])
    ]

    shuffled = [records.read_records(spark, path, seed).collect() for seed in (1, 1, 2)]
    assert stored != shuffled[0] == shuffled[1] != shuffled[2]
    assert sorted(shuffled[0], key=lambda row: row.start) == stored


def test_files_match_documented_layout(spark, vocabulary, tmp_path):
    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    records.write_records(
        documents(spark, [(7, ""), (5, "")]), vocabulary, str(tmp_path)
    )
    length = struct.pack("<Q", 11)
    payloads = [struct.pack("<BqH", 1, doc_id, vocabulary.end_id) for doc_id in (5, 7)]
    expected = b"".join(
        length + compute_masked_crc(length) + payload + compute_masked_crc(payload)
        for payload in payloads
    )
    assert (tmp_path / "part-00000.rec").read_bytes() == expected
    assert (tmp_path / "part-00000.idx").read_bytes() == struct.pack("<4Q", 0, 0, 27, 1)


def test_decode_detects_bit_flip_or_truncation_at_any_byte():
    record = records.encode_record(b"payload")
    assert records.decode_record(record) == b"payload"
    for offset in range(len(record)):
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        )
        for corrupted in (bit_flipped, record[:offset]):
            with pytest.raises(records.CorruptRecordError):
                records.decode_record(corrupted)


@pytest.mark.parametrize("name", ["part-00000.rec", "part-00000.idx"])
def test_reading_truncated_file_raises(spark, vocabulary, tmp_path, name):
    records.write_records(
        documents(spark, [(1, "some words")]), vocabulary, str(tmp_path)
    )
    (tmp_path / name).write_bytes((tmp_path / name).read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_valid_dataset_that_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    with pytest.raises(FileNotFoundError):
        records.read_records(spark, str(tmp_path))
    assert records.write_records(documents(spark, []), vocabulary, str(tmp_path)) == []
    assert records.read_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        records.write_records(
            documents(spark, EDGE_CASE_ROWS), vocabulary, str(tmp_path)
        )

"""Test token files: lossless round trips, random access and task retries."""

import pickle
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import token_output
from tallyhouse.llm.jobs import token_files
from tallyhouse.llm.recipe import WORD_TOKENIZER
from tallyhouse.llm.sequence_files import SequenceDataset, SequenceFile, SequenceWriter
from tallyhouse.llm.token_output import read_documents, write_sequences
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def tokenize_with_offsets(
    tokenizer_name: str, texts: list[str | None]
) -> list[tuple[int, int, list[int]]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = []
    offset = 0
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((doc_id, offset, ids))
        offset += len(ids)
    return rows


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_and_sequences_match_reference_tokenizer(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 * seed) for seed in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    output_dir = f"file://{tmp_path}/a b"
    docs_df = add_conflicting_columns(documents(spark, texts)).orderBy("text")
    with settings(spark, NO_COALESCE_CONF):
        manifest = write_sequences(
            docs_df, output_dir, get_tokenizer_path(name), end_id=1, length=16, pad_id=9
        ).collect()
    expected = tokenize_with_offsets(name, texts)
    assert (
        len(manifest) > 1
        and collect_sorted_rows(read_documents(spark, output_dir)) == expected
    )

    sequences = [row for shard in manifest for row in SequenceFile(shard.path)]
    ids = np.stack([ids for ids, _ in sequences])
    masks = np.array([mask.to_pylist() for _, mask in sequences])
    assert ids.shape == (manifest[-1].first_sequence + manifest[-1].n_sequences, 16)
    assert ids[masks].tolist() == [
        token_id for *_, doc_tokens in expected for token_id in doc_tokens
    ] and set(ids[~masks]) == {9}


@pytest.mark.parametrize("n_documents", [0, 40])
def test_dataset_supports_random_access_across_shards(spark, tmp_path, n_documents):
    docs_df = documents(spark, (prose(seed, 30) for seed in range(n_documents)))
    output_dir = str(tmp_path)
    with settings(spark, NO_COALESCE_CONF):
        manifest = write_sequences(
            docs_df, output_dir, get_tokenizer_path(WORD_TOKENIZER), end_id=1, length=16
        ).collect()
    expected = [
        ids.tolist() for shard in manifest for ids, _ in SequenceFile(shard.path)
    ]
    dataset = pickle.loads(pickle.dumps(SequenceDataset(output_dir)))
    assert [
        dataset[index][0].tolist() for index in range(-len(dataset), len(dataset))
    ] == 2 * expected
    with pytest.raises(IndexError):
        dataset[len(expected)]


def test_multi_batch_file_supports_zero_copy_reads_and_large_token_ids(tmp_path):
    path = str(tmp_path / "ids.arrow")
    token_arrays = [
        np.arange(size, dtype=np.int32) % 99_000 for size in (5, 2_500_000, 0, 7)
    ]
    writer = SequenceWriter(path, length=1000, largest_id=99_000, pad_id=0)
    writer.append(pa.array([4, 5, 6, None]), pa.array(token_arrays), end_id=99_000)
    writer.close()

    sequence_file = SequenceFile(path)
    expected_ids = np.concatenate([[*ids, 99_000] for ids in token_arrays])
    allocated_before = pa.total_allocated_bytes()
    ids, mask = sequence_file[2222]
    assert pa.total_allocated_bytes() == allocated_before and not ids.flags.owndata
    assert (
        np.array_equal(ids, expected_ids[2_222_000:2_223_000])
        and mask.true_count == 1000
        and sequence_file[-1][1].true_count == 16
    )
    assert np.array_equal(
        np.concatenate(
            [doc_tokens.flatten() for *_, doc_tokens in sequence_file.documents()]
        ),
        expected_ids,
    )


def test_writes_duplicate_and_null_ids_and_rejects_existing_output(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(None, "a"), (2, "b"), (2, "b"), (1, None)], "doc_id int, text string"
    )
    write_sequences(
        docs_df, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert collect_sorted_rows(
        read_documents(spark, str(tmp_path)), "start", "doc_id"
    ) == [(0, 1), (1, 2), (3, 2), (5, None)]
    with pytest.raises(AnalysisException):
        write_sequences(
            docs_df, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), end_id=1
        )


def test_ignores_shards_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    class FailOnceWriter(SequenceWriter):
        def close(self):
            super().close()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

    monkeypatch.setattr(token_output, "SequenceWriter", FailOnceWriter)
    texts = [prose(seed, 20) for seed in range(5)]
    manifest_df = write_sequences(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert len(list(Path(tmp_path, "shards").iterdir())) == 2 * manifest_df.count()
    assert collect_sorted_rows(
        read_documents(spark, str(tmp_path))
    ) == tokenize_with_offsets(WORD_TOKENIZER, texts)


def test_sample_checksums_match_reference(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(token_files(spark, sample_dir)) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in tokenize_with_offsets(WORD_TOKENIZER, texts)
    ]

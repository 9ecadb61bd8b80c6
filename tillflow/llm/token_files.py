"""Read and write a corpus as binary files of token ids.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one data byte each. The output
directory contains the data files under `tokens/`, in the format described in `token_frames`, and `manifest.json`, which
lists the files in order and maps ranks to ids. The manifest is written last, so it also marks the output as complete.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillflow.llm.ragged import RaggedArray
from tillflow.llm.tasks import (
    WorkerCachedBroadcast,
    slice_batches,
    small_batches,
    sanitize_text,
)
from tillflow.llm.token_frames import (
    FRAME_TERMINATOR,
    DOCUMENT_DTYPE,
    Frame,
    encode_numbers,
    read_frames,
)
from tillflow.llm.tokenizing import (
    TextEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import materialize, working_tables

MANIFEST_FILE = "manifest.json"
TOKENS_DIR = "tokens"

# A frame holds about one slice of ids, which limits each file to tens of megabytes.
FRAMES_PER_FILE = 16

_STRINGS_PER_CALL = 256


def input_file_order() -> list[Column]:
    """Return sort keys that preserve the row order of the input files."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    order: Sequence[Column] | None = None,
) -> None:
    """Tokenize `(doc_id, text)` rows without special tokens, append `end_id` to each, and write to a new directory.

    Documents are sorted ascending by `order`, which defaults to `doc_id` with nulls first. Ties are broken by a hash of
    the token ids, and duplicate rows are preserved. Null or empty text produces only `end_id`, and no text is
    truncated. Empty input produces a manifest with no files. Other columns are ignored. Each text is tokenized once.
    """
    spark = docs_df.sparkSession
    folder = Folder(docs_df.sparkSession, output_dir)
    definition = read_tokenizer_definition(tokenizer_path)
    vocab_size = max(end_id, *load_tokenizer(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoder = WorkerCachedBroadcast(spark, lambda: _build_library_encoder(definition))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = encoder.get().ids(batch["text"])
            terminated_ids = RaggedArray.of(
                np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id),
                ids.lengths() + 1,
            )
            yield batch.drop_columns("text").append_column(
                "ids", terminated_ids.to_bytes()
            )

    sort_keys = {
        f"key_{index}": key for index, key in enumerate(order or [col("doc_id")])
    }
    texts_df = docs_df.select(
        *(key.alias(name) for name, key in sort_keys.items()),
        col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
    )
    with working_tables(spark), small_batches(spark):
        schema = texts_df.drop("text").schema.add("ids", "binary")
        encoded_df = materialize(
            texts_df.mapInArrow(encode_batches, schema), compression="zstd"
        )
        ids_by_rank = _ids_by_frequency(encoded_df, id_dtype, vocab_size)
        _write_frames(
            encoded_df.orderBy(*sort_keys, xxhash64("ids")),
            folder / TOKENS_DIR,
            id_dtype,
            ids_by_rank,
        )
    manifest = {
        "end_id": end_id,
        "ids_by_rank": ids_by_rank,
        "files": _list_files(spark, folder / TOKENS_DIR),
    }
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))


def read_token_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    folder = Folder(spark, output_dir)
    manifest = json.loads(folder.read_text(MANIFEST_FILE))
    offsets = {file["name"]: file["start"] for file in manifest["files"]}
    manifest_broadcast = spark.sparkContext.broadcast(
        (offsets, np.array(manifest["ids_by_rank"], "<u4"))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_offsets, ids_by_rank = manifest_broadcast.value
        for name, frames in _iter_file_frames(batches):
            offset = file_offsets[name]
            for frame in frames:
                ranks = frame.ranks()
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            frame.documents["doc_id"].copy(),
                            mask=frame.documents["is_null"].copy(),
                        ),
                        "start": offset + ranks.offsets[:-1],
                        "n_tokens": ranks.lengths(),
                        "ids": ranks.holding(ids_by_rank[ranks.values]).to_bytes(),
                    }
                )
                offset += frame.n_tokens

    return _read_binary_files(spark, folder / TOKENS_DIR).mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_library_encoder(definition: str) -> TextEncoder:
    tokenizer = load_tokenizer(definition)
    return TextEncoder(tokenizer, partial(_encode_with_library, tokenizer))


def _encode_with_library(tokenizer: Tokenizer, strings: list[str]) -> RaggedArray:
    """Return each string's token ids. Strings are batched as pre-tokenized input to avoid one call per string."""
    ids, lengths = [], []
    for batch in batched(strings, _STRINGS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return RaggedArray.of(np.array(ids, np.int32), lengths)


def _ids_by_frequency(
    encoded_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> list[int]:
    """Return observed token ids by descending frequency, then by id. Each task emits at most one count per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"], id_dtype).values,
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        encoded_df.select("ids")
        .mapInArrow(count_ids, "id bigint, uses bigint")
        .groupBy("id")
        .sum("uses")
        .collect()
    )
    return [
        token_id for token_id, _ in sorted(totals, key=lambda row: (-row[1], row[0]))
    ]


def _write_frames(
    sorted_df: DataFrame, path: str, id_dtype: np.dtype, ids_by_rank: list[int]
) -> None:
    ranks_by_id = np.zeros(max(ids_by_rank, default=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def serialize_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids = RaggedArray.of_bytes(batch["ids"], id_dtype)
            documents = np.empty(len(batch), DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["is_null"] = batch["doc_id"].is_null()
            documents["n_tokens"] = ids.lengths()
            yield pa.record_batch(
                {
                    "frame": [
                        Frame(
                            documents, *encode_numbers(ranks_by_id[ids.values])
                        ).to_bytes()
                    ]
                }
            )

    # The text writer copies bytes unchanged. Unlike Python file I/O, it works on every file system that Spark
    # supports, and its commit protocol keeps files from failed or duplicate task attempts out of the output.
    frames_df = (
        sorted_df.select("doc_id", "ids")
        .mapInArrow(serialize_frames, "frame binary")
        .select(col("frame").cast("string"))
    )
    frames_df.write.option("maxRecordsPerFile", FRAMES_PER_FILE).text(
        path, compression="none", lineSep=FRAME_TERMINATOR
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(path).where(col("length") > 0)
    return files_df.select(col("_metadata.file_name").alias("name"), "content")


def _iter_file_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[Frame]]]:
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"], strict=True
        ):
            yield name, read_frames(memoryview(content.as_buffer()))


def _list_files(spark: SparkSession, path: str) -> list[dict]:
    """List the files in document order, with token offsets and counts derived from their frame metadata."""

    def count_file_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, frames in _iter_file_frames(batches):
            yield pa.record_batch(
                {"name": [name], "n_tokens": [sum(frame.n_tokens for frame in frames)]}
            )

    token_counts = dict(
        _read_binary_files(spark, path)
        .mapInArrow(count_file_tokens, "name string, n_tokens bigint")
        .collect()
    )
    names = sorted(token_counts, key=_parse_task_and_file_number)
    offsets = accumulate((token_counts[name] for name in names), initial=0)
    return [
        {"name": name, "start": offset, "n_tokens": token_counts[name]}
        for name, offset in zip(names, offsets, strict=False)
    ]


def _parse_task_and_file_number(name: str) -> tuple[int, int]:
    task_number, file_number = re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", name).groups()
    return int(task_number), int(file_number)

"""Store a tokenized corpus as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Each file holds a range of documents, concatenated and packed into rows of ``sequence_length`` token ids:

- ``input_ids``: a fixed-size list of uint16 if the vocabulary fits, otherwise uint32;
- ``attention_mask``: a fixed-size list of booleans, false only for padding in a file's last sequence;
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in this sequence.

The Parquet table ``manifest`` in the same folder records the file order. It is written last and lists only the
output of successful tasks, so orphaned files from lost executors are never read.
"""

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, xxhash64

from tallymart.llm.arrays import (
    list_array,
    list_sizes,
    sizes_to_offsets,
    run_indices,
    iter_text_chunks,
)
from tallymart.llm.tokenizing import (
    TextEncoder,
    drops_whitespace,
    ids_to_bytes,
    load_tokenizer,
    broadcast_tokenizer,
    sanitize_utf8,
)
from tallymart.sources.files import Folder

# Words are tokenized in batches of this size, joined by a rare separator so the ids can be split per word.
_WORDS_PER_CALL = 64
_SEPARATOR = " ~ "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, write them to a new ``folder`` in id order and return the manifest.

    Each task streams its range partition to a separate file, so ``folder`` must be accessible to all
    executors. Null or empty text is encoded as just ``eos_id``, and long texts span multiple sequences.
    Null ids sort first, and rows with duplicate ids are all written in a deterministic order. Other columns are
    ignored. Empty input produces an empty manifest and no token files.
    """
    if sequence_length < 1 or not 0 <= eos_id < 2**31:
        raise ValueError("sequence_length must be positive, and end_id a token id")
    spark = docs.sparkSession
    folder = Folder(spark, folder).path
    get_encoder = broadcast_tokenizer(spark, tokenizer_file, _build_library_encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        )
        if (chunk := next(chunks, None)) is None:
            return
        encode, max_id = get_encoder()
        file_no = TaskContext.get().partitionId()
        file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.arrows"
        fs, path = _resolve_filesystem(folder)
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            writer = _SequenceWriter(
                sink,
                sequence_length,
                np.uint16 if max(max_id, eos_id) < 2**16 else np.uint32,
            )
            while chunk is not None:
                writer.add(chunk["doc_id"], encode(chunk["text"]), eos_id)
                chunk = next(chunks, None)
            writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"file_no": file_no, "file": file_name, "n_tokens": writer.n_tokens}]
        )

    sort_keys = (col("doc_id"), xxhash64("text"))
    file_stats = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitize_utf8(text_col).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file_no long, file string, n_tokens long")
    )
    # An unpartitioned window is fine here: there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file_no")) - col("n_tokens")
    manifest = file_stats.withColumns(
        {"start": start, "n_sequences": ceil(col("n_tokens") / sequence_length)}
    )
    Folder(spark, folder).create()
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array or, with ``as_bytes``, little-endian int32 binary, which is cheaper to pass downstream.
    """
    folder = Folder(spark, folder).path
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                for docs in _reassemble_documents(
                    pa.ipc.open_stream(source), entry["start"], entry["n_tokens"]
                ):
                    yield (
                        docs.set_column(2, "token_ids", ids_to_bytes(docs["token_ids"]))
                        if as_bytes
                        else docs
                    )

    schema = (
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<int>'}"
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


class MappedSequences:
    """Zero-copy random access to the sequences in a local file. Results are views into a memory map."""

    def __init__(self, path: str):
        self._table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of the sequence at ``index``."""
        return (
            self._table["input_ids"][index].values.to_numpy(),
            self._table["attention_mask"][index].values,
        )


class _SequenceWriter:
    """Packs a stream of documents into fixed-length sequences, buffering only the last partial sequence."""

    def __init__(self, sink: pa.NativeFile, sequence_length: int, dtype: type):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = sequence_length
        self._ids = np.empty(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, id_lists: pa.ListArray, eos_id: int) -> None:
        sizes = list_sizes(id_lists)
        ids = np.insert(
            id_lists.flatten().to_numpy().astype(self._ids.dtype),
            sizes_to_offsets(sizes)[1:],
            eos_id,
        )
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + sizes_to_offsets(sizes + 1)[:-1]]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, ids])
        self.n_tokens += len(ids)
        self._write(len(self._ids) - len(self._ids) % self._length)

    def close(self) -> None:
        self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_ids: int) -> None:
        if n_ids == 0:
            return
        padding = (0, -n_ids % self._length)
        n_docs = np.searchsorted(self._starts, n_ids)
        row_indices, offsets = np.divmod(self._starts[:n_docs], self._length)
        docs_per_row = np.bincount(
            row_indices, minlength=(n_ids + padding[1]) // self._length
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(self._ids[:n_ids], padding)), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(np.ones(n_ids, bool), padding)), self._length
            ),
            list_array(self._doc_ids[:n_docs], docs_per_row),
            list_array(offsets.astype(np.int32), docs_per_row),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_ids:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_ids


def _reassemble_documents(
    stream: pa.RecordBatchReader, start: int, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from packed sequences. Each is emitted once the next starts or all ids have been read."""
    ids = np.empty(0, np.int32)
    doc_ids = pa.array([], pa.int64())
    bounds = np.empty(0, np.int64)
    n_read = 0
    for batch in stream:
        row_indices = run_indices(list_sizes(batch["doc_starts"]))
        doc_starts = (
            n_read
            + row_indices * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        n_read += len(unpadded_ids)
        ids = np.concatenate([ids, unpadded_ids.to_numpy().astype(np.int32)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        bounds = np.concatenate(
            [bounds, doc_starts, np.full(int(n_read == n_tokens), n_tokens)]
        )
        n_complete = len(bounds) - 1
        n_ids = bounds[-1] - bounds[0]
        columns = [
            doc_ids[:n_complete],
            pa.array(start + bounds[:-1]),
            list_array(ids[:n_ids], np.diff(bounds)),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "token_ids"])
        ids = ids[n_ids:]
        doc_ids = doc_ids[n_complete:]
        bounds = bounds[-1:]
    if n_read != n_tokens:
        raise OSError(
            f"A token file holds {n_read} ids, but its manifest says {n_tokens}"
        )


def _build_library_encoder(definition: str) -> tuple[TextEncoder, int]:
    tokenizer = load_tokenizer(definition)

    def encode_individually(strings: list[str]) -> list[bytes]:
        encodings = (
            tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
            for string in strings
        )
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    [separator] = encode_individually([_SEPARATOR])

    def encode_batched(words: list[str]) -> list[bytes]:
        encoded = []
        for batch in (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ):
            parts = encode_individually([_SEPARATOR.join(batch)])[0].split(separator)
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            encoded += parts if is_valid_split else encode_individually(batch)
        return encoded

    encode = (
        encode_batched
        if separator and drops_whitespace(tokenizer)
        else encode_individually
    )
    return TextEncoder(tokenizer, encode), max(tokenizer.get_vocab().values())


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder)

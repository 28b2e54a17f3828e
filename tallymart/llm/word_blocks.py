"""Split a corpus into words once and store it in blocks that support key lookups against packed tables."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymart.llm.arrays import hash_words, list_array, split_words, iter_text_chunks
from tallymart.llm.packed import (
    matrix,
    encode_varints,
    materialize_by_part,
    decode_varints,
)
from tallymart.runtime import Workspace

_BLOCK_SCHEMA = (
    "part long, size long, doc_ids array<long>, marked array<boolean>, words_per_doc array<long>, "
    "codes binary, word_hashes binary"
)


class WordBlock(NamedTuple):
    """A few megabytes of dictionary-encoded documents. ``codes`` holds each word's index into ``word_hashes``."""

    doc_ids: pa.Array
    marked: np.ndarray
    words_per_doc: np.ndarray
    codes: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "WordBlock":
        return cls(
            row["doc_ids"],
            row["marked"].to_numpy(zero_copy_only=False),
            row["words_per_doc"].to_numpy(),
            decode_varints(row["codes"], 1).ravel().view(np.int64),
            np.frombuffer(row.get("word_hashes", b""), np.uint64),
        )


def materialize_word_blocks(
    workspace: Workspace,
    docs: DataFrame,
    id_col: str,
    text_col: str,
    marked: Column | bool = True,
) -> tuple[DataFrame, int]:
    """Materialize ``docs`` as word blocks and return them with the combined word and document count.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by a 64-bit hash. Each block has
    a unique ``part`` and stores the ``marked`` flag of each document.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        )
        for chunk_index, chunk in enumerate(chunks):
            words = split_words(pc.ascii_lower(chunk["text"]))
            # Assign smaller codes to frequent words so their varints take fewer bytes.
            frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId() << 32 | chunk_index],
                    "size": [len(words.codes) + len(chunk)],
                    "doc_ids": list_array(chunk["doc_id"], [len(chunk)]),
                    "marked": list_array(chunk["marked"], [len(chunk)]),
                    "words_per_doc": [words.per_text],
                    "codes": [
                        encode_varints(matrix(np.argsort(frequency_order)[words.codes]))
                    ],
                    "word_hashes": [
                        hash_words(words.distinct)[frequency_order].tobytes()
                    ],
                }
            )

    texts = docs.select(
        col(id_col).cast("long"),
        col(text_col).cast("string"),
        lit(marked).eqNullSafe(True),
    )
    # Sort so that a retried task builds identical blocks, even if a shuffle delivers its rows in a different order.
    texts = texts.toDF("doc_id", "text", "marked").sortWithinPartitions(
        "doc_id", "text", "marked"
    )
    blocks = materialize_by_part(
        workspace, texts.mapInArrow(build_blocks, _BLOCK_SCHEMA).repartition("part")
    )
    return blocks, blocks.agg(F.sum("size")).first()[0] or 0

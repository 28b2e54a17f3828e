"""Shared tokenization utilities: broadcasting tokenizers to executors and caching word encodings."""

import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tallymart.llm.arrays import (
    Words,
    concat_lists,
    list_array,
    list_sizes,
    sizes_to_offsets,
    python_values,
    release_unused_memory,
    split_words,
)

# Each worker caches token ids for this many short strings (about 100 MB). Uncached strings are re-encoded each time.
MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_CHARS = 32

Built = TypeVar("Built")
EncodeFn = Callable[[list[str]], list[bytes]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast the tokenizer file at ``path`` and return a getter that lazily calls ``factory`` on its contents.

    Executors do not need access to the file. Python workers retain broadcast values across tasks, so the
    instance built in a worker's first task is reused by later tasks, along with its caches.
    """
    state_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> Built:
        state = state_broadcast.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
            release_unused_memory()
        return state["built"]

    return get_or_create


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes in ``text``, since Python workers cannot decode them."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def ids_to_bytes(id_lists: pa.Array) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    byte_offsets = 4 * sizes_to_offsets(list_sizes(id_lists))
    token_ids = id_lists.flatten().to_numpy().astype("<u4")
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def memoize_encoder(encode: EncodeFn, max_entries: int) -> EncodeFn:
    """Wrap ``encode``, which maps strings to serialized token ids, so that it only encodes cache misses."""
    cache: dict[str, bytes] = {}

    def encode_with_cache(strings: list[str]) -> list[bytes]:
        cached = list(map(cache.get, strings))
        misses = list(
            dict.fromkeys(string for string, ids in zip(strings, cached) if ids is None)
        )
        encoded = dict(zip(misses, encode(misses)))
        cache.update(
            islice(
                (
                    entry
                    for entry in encoded.items()
                    if len(entry[0]) <= _MAX_CACHED_CHARS
                ),
                max_entries - len(cache),
            )
        )
        return [
            encoded[string] if ids is None else ids
            for string, ids in zip(strings, cached)
        ]

    return encode_with_cache


class TextEncoder:
    """Encodes text arrays using a function that maps strings to serialized 32-bit token ids.

    If ``tokenizer`` drops whitespace, a text's ids are the concatenated ids of its words. Most words in a
    corpus repeat, so only distinct words are encoded and the output is assembled with one Arrow gather.
    """

    def __init__(self, tokenizer: Tokenizer, encode: EncodeFn):
        self._by_word = drops_whitespace(tokenizer)
        self._encode = (
            memoize_encoder(encode, MAX_CACHE_ENTRIES) if self._by_word else encode
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce empty lists."""
        if self._by_word:
            segments = split_words(texts)
        else:
            segments = Words(
                texts.fill_null(""),
                np.arange(len(texts)),
                np.ones(len(texts), np.int64),
            )
        encoded = self._encode(python_values(segments.distinct))
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        token_ids = list_array(
            np.frombuffer(b"".join(encoded), np.int32), token_counts
        ).take(segments.codes)
        return concat_lists(token_ids, segments.per_text)


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer treats whitespace only as a word separator by testing each ASCII variant."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    words = [
        "It",
        "'s",
        "of",
        "the",
        "4",
        "2",
        ",",
        ".",
        "e",
        "\u0301",
        *" ".join(added_tokens).split(),
    ]
    expected_ids = [token_id for word in words for token_id in encode(word)]
    return all(
        encode(sep + sep.join(words) + sep) == expected_ids
        for sep in (*" \t\n\v\f\r", "  ", "\r\n")
    )

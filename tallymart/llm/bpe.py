"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a ``tokenizers`` file.

This module applies the merges itself, using one segment tree per piece (pre-token). Normalisation and
pre-tokenization follow the file's configuration, so every writing system is handled as in the original tokenizer.
Each task encodes the distinct words in one megabyte of text at a time and caches nothing between chunks.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallymart.llm.arrays import (
    SMALL_CHUNK_BYTES,
    find_sorted,
    concat_lists,
    list_array,
    list_sizes,
    sizes_to_offsets,
    run_indices,
    python_values,
    slices_by_size,
    split_words,
    iter_text_chunks,
)
from tallymart.llm.tokenizing import (
    drops_whitespace,
    load_tokenizer,
    broadcast_tokenizer,
    sanitize_utf8,
)

# Segment tree leaves are packed as ``rank << _SHIFT | position``, and pair keys as ``left << _SHIFT | right``.
_SHIFT = 32
_NO_MERGE = 1 << 62

# Trees are batched by width, with the total number of leaves per batch capped to fit in the CPU cache.
_FOREST_WIDTHS = (4, 8, 16, 32, 64, 128, 256)
_FOREST_LEAVES = 2**16

# An independently merged unit: a pre-token string, or the id of an added token, which needs no merging.
Piece = str | int


class BpeCodec:
    """Column functions that encode and decode like the ``tokenizers`` library, without adding special tokens.

    All functions are row-wise and need no shuffle: duplicate rows get identical results, empty input gives
    empty output, and other columns are ignored. Texts are never truncated.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._vocabulary = broadcast_tokenizer(spark, tokenizer_file, Vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids. Null is treated as empty text and returns an empty array."""
        return self._per_chunk(Vocabulary.encode, _chunk_texts, "array<int>")(
            sanitize_utf8(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ``token_ids``, keeping special tokens. Null and unknown ids are skipped; a null array returns ''."""
        return self._per_chunk(Vocabulary.decode, _chunk_id_lists, "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        result_type = "struct<token_ids: array<int>, decoded: string>"
        return self._per_chunk(Vocabulary.round_trip, _chunk_texts, result_type)(
            sanitize_utf8(text)
        )

    def _per_chunk(
        self, method: Callable, chunker: Callable, result_type: str
    ) -> Callable[[Column], Column]:
        get_vocabulary = self._vocabulary

        @arrow_udf(result_type)
        def bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in chunker(batch):
                    yield method(get_vocabulary(), batch[chunk])

        return bpe


class MergeRules:
    """BPE merge rules in rank order, each a tuple of (left, right, merged) token ids."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._leaves = {
            left << _SHIFT | right: rank << _SHIFT
            for rank, (left, right, _) in enumerate(rules)
        }
        self._made = np.array([merged_id for _, _, merged_id in rules], np.int64)
        self._pairs, self._pair_leaves = (
            np.array(sorted(self._leaves.items()), np.int64).reshape(-1, 2).T.copy()
        )

    def apply_to_all(self, pieces: pa.ListArray) -> pa.ListArray:
        """Apply the merges to each list of 32-bit symbols. Short lists are bucketed by length and vectorised."""
        buckets = np.searchsorted(_FOREST_WIDTHS, list_sizes(pieces), side="right")
        merged = []
        for bucket, width in enumerate(_FOREST_WIDTHS):
            group, n_trees = pieces.filter(buckets == bucket), _FOREST_LEAVES // width
            merged += [
                self._apply_together(group[i : i + n_trees], width)
                for i in range(0, len(group), n_trees)
            ]
        long_pieces = pieces.filter(buckets == len(_FOREST_WIDTHS))
        merged.append(
            pa.array(
                (self.apply(piece.values.to_numpy().tolist()) for piece in long_pieces),
                pieces.type,
            )
        )
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def apply(self, symbols: list[int]) -> list[int]:
        """Repeatedly merge the leftmost lowest-rank pair until no rule applies, in O(n log n).

        Leaf ``i`` of a min segment tree holds the rank and position of the pair starting at symbol ``i``, so
        the root always identifies the next merge. Each merge updates three leaves.
        """
        size, get_leaf = len(symbols), self._leaves.get
        if size < 2:
            return symbols
        # -1 marks a symbol removed by a merge. The appended -1 is a sentinel for both ends of the list.
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        tree = [_NO_MERGE] * size
        tree += [
            get_leaf(symbols[pos] << _SHIFT | symbols[pos + 1], _NO_MERGE) | pos
            for pos in range(size)
        ]
        for node in range(size - 1, 0, -1):
            left_min = tree[2 * node]
            right_min = tree[2 * node + 1]
            tree[node] = left_min if left_min < right_min else right_min

        while tree[1] < _NO_MERGE:
            rank, left = divmod(tree[1], 1 << _SHIFT)
            right = next_pos[left]
            symbols[left], symbols[right] = self._made.item(rank), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, prev_pos[left]) if left else (right, left):
                node = size + pos
                min_value = (
                    get_leaf(symbols[pos] << _SHIFT | symbols[next_pos[pos]], _NO_MERGE)
                    | pos
                )
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    if tree[node ^ 1] < min_value:
                        min_value = tree[node ^ 1]
                    node >>= 1
        return [symbol for symbol in symbols if symbol >= 0]

    def _apply_together(self, pieces: pa.ListArray, width: int) -> pa.ListArray:
        """Vectorised ``apply`` over a batch of trees: each level is one array, and the last holds all the roots.

        Every piece is shorter than ``width``, so at least one -1 sentinel separates it from the next.
        """
        n_leaves = len(pieces) * width
        symbol_positions = np.flatnonzero(
            np.arange(width) < list_sizes(pieces)[:, None]
        )
        symbols = np.full(n_leaves, -1, np.int64)
        symbols[symbol_positions] = pieces.flatten().to_numpy()
        prev_pos = np.arange(n_leaves) - 1
        next_pos = np.roll(np.arange(n_leaves), -1)
        leaves = np.full(n_leaves, _NO_MERGE, np.int64)

        def update_leaves(starts: np.ndarray) -> None:
            has_rank, rule_indices = find_sorted(
                self._pairs, symbols[starts] << _SHIFT | symbols[next_pos[starts]]
            )
            leaves[starts] = _NO_MERGE
            leaves[starts[has_rank]] = (
                self._pair_leaves[rule_indices] | starts[has_rank]
            )

        update_leaves(symbol_positions)
        levels = [leaves]
        while len(levels[-1]) > len(pieces):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(roots := levels[-1][levels[-1] < _NO_MERGE]):
            left = roots & (1 << _SHIFT) - 1
            right = next_pos[left]
            symbols[left], symbols[right], leaves[right] = (
                self._made[roots >> _SHIFT],
                -1,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_leaves(np.concatenate([prev_pos[left], left]))
            nodes = np.concatenate([prev_pos[left], left, right])
            for child_level, parent_level in zip(levels, levels[1:]):
                parent_level[nodes >> 1] = np.minimum(
                    child_level[nodes], child_level[nodes ^ 1]
                )
                nodes >>= 1
        is_valid = symbols >= 0
        return list_array(
            symbols[is_valid].astype(np.int32), is_valid.reshape(-1, width).sum(axis=1)
        )


class Vocabulary:
    """Executor-side encoder and decoder built from a tokenizer file's tokens and merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _require_plain_bpe(spec)
        model = spec["model"]
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._by_word = drops_whitespace(tokenizer)
        self._cut_ascii = _build_ascii_pre_tokenizer(spec) if self._by_word else None

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        # A character's lookup key is 2 * code point, plus 1 if it ends a piece.
        char_entries = sorted(
            (2 * ord(token[0]) + is_last, token_id)
            for is_last, suffix in enumerate(("", word_suffix))
            for token, token_id in vocab.items()
            if token and token[1:] == suffix
        )
        self._letters, self._letter_ids = (
            np.array(char_entries, np.int32).reshape(-1, 2).T.copy()
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_strings(texts.fill_null(""))
        words = split_words(texts)
        return concat_lists(
            self._encode_strings(words.distinct).take(words.codes), words.per_text
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        sizes = list_sizes(id_lists)
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            sizes = np.bincount(run_indices(sizes)[is_known], minlength=len(sizes))
        if self._decoder is None:
            return pc.binary_join(list_array(tokens, sizes), " ")
        return pa.array(
            map(self._decoder.decode, list_array(tokens, sizes).to_pylist()),
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_strings(self, strings: pa.Array) -> pa.ListArray:
        """Pre-tokenize the strings and apply the merges once per distinct piece."""
        piece_to_code: dict[Piece, int] = {
            token_id: code for code, token_id in enumerate(self._added.values())
        }
        added = pa.array(
            [[token_id] for token_id in piece_to_code], pa.list_(pa.int32())
        )
        codes, piece_counts = [], []
        for pieces in map(self._pieces, python_values(strings)):
            codes += [
                piece_to_code.setdefault(piece, len(piece_to_code)) for piece in pieces
            ]
            piece_counts.append(len(pieces))
        merged = self._merges.apply_to_all(
            self._spell(list(piece_to_code)[len(added) :])
        )
        return concat_lists(
            pa.concat_arrays([added, merged]).take(np.array(codes, np.int64)),
            np.array(piece_counts),
        )

    def _pieces(self, text: str) -> list[Piece]:
        if text in self._added:
            return [self._added[text]]
        if self._at_added.search(text):
            return [
                piece
                for part in self._at_added.split(text)
                for piece in self._pieces(part)
            ]
        if self._cut_ascii and text.isascii() and text.isprintable():
            return self._cut_ascii(text)
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None or not text:
            return [text] if text else []
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _spell(self, pieces: list[str]) -> pa.ListArray:
        """Map each piece's characters to token ids, dropping out-of-vocabulary characters."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        keys = 2 * np.frombuffer("".join(pieces).encode("utf-32-le"), "<i4")
        keys[sizes_to_offsets(sizes)[1:][sizes > 0] - 1] += 1
        is_known, indices = find_sorted(self._letters, keys)
        return list_array(
            self._letter_ids[indices],
            np.bincount(run_indices(sizes)[is_known], minlength=len(pieces)),
        )


def _build_ascii_pre_tokenizer(spec: dict) -> Callable[[str], list[str]] | None:
    """Build a fast-path pre-tokenizer for printable ASCII words, or return None if the config is unsupported.

    Unicode normalisation, whitespace collapsing and byte-level mapping are no-ops for such words. If the only
    other steps are lower-casing and a single split pattern, just those two need to be applied.
    """
    normalizer = spec["normalizer"] or {"normalizers": []}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    lowercase = False
    for step in normalizer.get("normalizers", [normalizer]):
        match step:
            case {"type": "Lowercase"}:
                lowercase = True
            case {"type": "NFC" | "NFD" | "NFKC" | "NFKD"} | {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
            }:
                pass
            case _:
                return None
    match pre_tokenizer.get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            find_all = regex.compile(pattern).findall
            return (lambda word: find_all(word.lower())) if lowercase else find_all
    return None


def _require_plain_bpe(spec: dict) -> None:
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported = [option for option in model_options if spec["model"].get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE" or unsupported:
        raise ValueError(
            f"Only plain BPE is supported, not {spec['model']['type']} with the options {unsupported}"
        )


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return iter_text_chunks(texts, SMALL_CHUNK_BYTES)


def _chunk_id_lists(id_lists: pa.Array) -> Iterator[slice]:
    return slices_by_size(list_sizes(id_lists), SMALL_CHUNK_BYTES // 4)

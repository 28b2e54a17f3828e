"""Test the BPE codec and token files against the ``tokenizers`` library on full texts."""

import itertools
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallymart.llm import arrays
from tallymart.llm.bpe import BpeCodec, MergeRules, Vocabulary
from tallymart.llm.token_files import (
    MappedSequences,
    read_token_files,
    write_token_files,
)
from tallymart.llm.tokenizing import drops_whitespace, tokenizer_path
from tallymart.runtime import session_settings
from tests.builders import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words

WORD_BPE = tokenizer_path("word_bpe_49k.json")
BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(random_words(random.Random(1), 5000, "Word")),
    "ab" * 20_000,
    "a" * 1001,
]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations(list(itertools.product(range(5), repeat=2))),
)
def test_merges_leftmost_lowest_rank_pair_first(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs[:12])}
    expected = list(symbols)
    rules = [(left, right, (left + 2 * right + 1) % 5) for left, right in ranks]
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(expected))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [rules[rank][2]]
    assert MergeRules(rules).apply(symbols) == expected


@pytest.mark.parametrize("n_rules", [0, 3, 12, 25])
def test_batched_merge_matches_per_piece_merge(n_rules):
    rng = random.Random(n_rules)
    pairs = rng.sample(list(itertools.product(range(5), repeat=2)), n_rules)
    merges = MergeRules([(left, right, rng.randrange(5)) for left, right in pairs])
    sizes = [*range(300), *[200] * 300, *range(20, -1, -1)]
    pieces = [rng.choices(range(5), k=size) for size in sizes]
    merged = merges.apply_to_all(pa.array(pieces, pa.list_(pa.int32())))
    assert merged.to_pylist() == [merges.apply(piece) for piece in pieces]


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"normalizer": None},
        {"normalizer": {"type": "Replace", "pattern": {"String": "e"}, "content": "o"}},
    ],
)
def test_ascii_tokenization_matches_reference(changes):
    tokenizer_json = json.dumps(
        json.loads(Path(WORD_BPE).read_text(encoding="utf-8")) | changes
    )
    rng = random.Random(0)
    parts = [
        *map(chr, range(128)),
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert Vocabulary(tokenizer_json).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_on_arbitrary_text(path):
    vocabulary = Vocabulary(Path(path).read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(path)
    assert drops_whitespace(reference) == (path == WORD_BPE)

    edge_cases = st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "\u0301", "Σ"])

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text(max_size=6) | edge_cases).map("".join))
    def assert_matches_reference(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert vocabulary.round_trip(pa.array([text])).to_pylist() == [
            {"token_ids": ids, "decoded": decoded}
        ]

    assert_matches_reference()


def test_byte_level_round_trip_is_lossless(spark):
    codec = BpeCodec(spark, BYTE_BPE)
    docs = make_documents_df(spark, TEXTS * 2).withColumn("ids", lit("old"))
    rows = sorted(
        docs.withColumn("ids", codec.encode("text"))
        .withColumn("back", codec.decode("ids"))
        .collect()
    )
    assert [row.ids for row in rows] == reference_token_ids(BYTE_BPE, TEXTS * 2)
    assert [row.back for row in rows] == [text or "" for text in TEXTS * 2]
    assert docs.limit(0).select(codec.round_trip("text")).collect() == []


def test_codec_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    codec = BpeCodec(spark, WORD_BPE)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 49407],)], "ids array<int>"
    ).coalesce(1)
    assert bag(ids_df.select(codec.decode("ids"))) == bag(
        [("",), ("",), ("! <|endoftext|>",)]
    )
    # These bytes are deliberately invalid UTF-8.
    assert (
        ids_df.select(codec.encode(lit(b"a \xff"))).first()[0]
        == reference_token_ids(WORD_BPE, ["a \ufffd"])[0]
    )


def test_rejects_unsupported_tokenizer_options():
    spec = json.loads(Path(WORD_BPE).read_text(encoding="utf-8"))
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary(json.dumps(spec))


@pytest.mark.parametrize(
    "path, end_id, length", [(WORD_BPE, 2, 16), (BYTE_BPE, 70_000, 1)]
)
def test_token_files_round_trip_documents_and_sequences(
    spark, tmp_path, monkeypatch, path, end_id, length
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 40)
    output_dir = tmp_path / "token files"
    expected = [[*ids, end_id] for ids in reference_token_ids(path, TEXTS)]
    docs = make_documents_df(
        spark, TEXTS[::-1], ids=list(range(len(TEXTS)))[::-1]
    ).withColumn("start", lit("mine"))
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        manifest = sorted(
            write_token_files(docs, str(output_dir), path, end_id, length).collect()
        )
    assert len(manifest) == 3
    (output_dir / "tokens-000000-of-a-lost-task.arrows").write_bytes(b"cut off")

    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == list(
        zip(itertools.count(), offsets, expected)
    )
    unmasked_ids = []
    for entry in manifest:
        sequences = MappedSequences(str(output_dir / entry.file))
        assert len(sequences) == entry.n_sequences
        for ids, mask in sequences:
            assert len(ids) == len(mask) == length and not ids.flags.owndata
            unmasked_ids += itertools.compress(ids.tolist(), mask.to_pylist())
    assert unmasked_ids == list(itertools.chain(*expected))


def test_token_files_handle_null_ids_duplicate_ids_and_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, ["a", "a", None], ids=[4, 4, None]),
        f"{tmp_path}/odd",
        WORD_BPE,
        2,
    )
    assert bag(read_token_files(spark, f"{tmp_path}/odd"), "doc_id", "start") == bag(
        [(None, 0), (4, 1), (4, 3)]
    )
    assert (
        write_token_files(
            make_documents_df(spark, []), f"{tmp_path}/none", WORD_BPE, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []

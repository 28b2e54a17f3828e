"""Test the predefined corpus queries on sample data and the pipeline on a synthetic corpus."""

import hashlib
import itertools
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymart.llm import queries, sql
from tallymart.llm.tokenizing import tokenizer_path
from tallymart.runtime import Workspace
from tests.builders import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, words


def read_column_by_doc_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.top_inner_products, sql.TOP_INNER_PRODUCTS),
    ],
    ids=["near duplicates", "inner products"],
)
def test_matches_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = query(spark, sample_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert bag(result_df) == bag(expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    id_digests = (hashlib.sha256(np.array(ids, "<u4")).hexdigest() for ids in encoded)
    text_digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in tokenizer.decode_batch(encoded, False)
    )
    assert bag(queries.bpe_digests(spark, sample_dir)) == bag(
        zip(texts, map(len, encoded), id_digests, text_digests)
    )

    with_eos = [np.array([*ids, 2], "<u4") for ids in encoded]
    expected = zip(
        texts,
        itertools.accumulate(map(len, with_eos), initial=0),
        map(len, with_eos),
        map(zlib.crc32, with_eos),
    )
    assert bag(queries.token_file_contents(spark, sample_dir)) == bag(expected)


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    kept_by_id = dict(
        queries.quality_verdicts(spark, sample_dir).select("doc_id", "kept").collect()
    )
    confusion = Counter(
        (label, kept_by_id[doc_id])
        for doc_id, label in read_column_by_doc_id(
            sample_dir, "labels", "quality"
        ).items()
    )
    assert (
        confusion[1, True] > 10 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_detects_held_out_toxic_documents(spark, large_sample_dir):
    labels = read_column_by_doc_id(large_sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] > 2.5 * confusion[1, 0]
        and confusion[0, 0] > 200 * confusion[0, 1]
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


def test_shard_metadata_matches_documents(spark, sample_dir):
    contents = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    assert bag(row[:3] for row in rows) == bag(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in contents.items()
    )
    assert all(row.grown_shard in (row.shard, 24) for row in rows)


def test_page_texts_are_non_empty_and_contain_no_markup(spark, sample_dir):
    texts = [row.text for row in queries.page_texts(spark, sample_dir).collect()]
    assert texts and all(
        text and "</" not in text and "&amp;" not in text for text in texts
    )


def test_mixture_matches_target_weights_by_true_language(spark, sample_dir):
    language_by_id = read_column_by_doc_id(sample_dir, "documents", "lang")
    token_counts = Counter()
    for row in queries.language_mixture(spark, sample_dir).collect():
        token_counts[language_by_id[row.doc_id]] += row.rate * row.n_tokens
    assert {
        lang: n / token_counts.total() for lang, n in token_counts.items()
    } == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.03)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    languages = ["en", "en", "en", "de"] * 100
    texts = [" ".join(random_words(rng, 60, language)) + "." for language in languages]
    # "grobnik" is a placeholder for a toxic term.
    texts[:60] = [f"grobnik {text}" for text in texts[:60]]
    texts[300:310] = EDGE_CASE_TEXTS
    texts[310:314] = [
        texts[100],
        f"{texts[100]} More.",
        f"Home | News\n{texts[312]}",
        "a | b | c\n" * 20,
    ]
    docs = {
        "doc_id": range(400),
        "text": texts,
        "lang": languages,
        "n_chars": [-1] * 400,
        "kept": ["mine"] * 400,
    }
    labels = {
        "doc_id": range(10, 200),
        "quality": [1] * 190,
        "toxic": [1] * 50 + [0] * 140,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    df, stage_outputs = spark.createDataFrame(pa.table(docs)).coalesce(2), []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == list(docs)
        df = Workspace(spark).store(stage(spark, df, str(tmp_path)))
        stage_outputs.append({row.doc_id: row for row in df.collect()})
    non_toxic, cleaned, deduplicated, mixed, tokenized = stage_outputs

    assert non_toxic.keys() - range(300, 314) == {*range(60, 400)} - {*range(300, 314)}
    assert cleaned.keys() == {
        doc_id for doc_id in non_toxic if len(words(texts[doc_id])) >= 10
    } - {313}
    assert (cleaned[312].text, cleaned[312].n_chars) == (
        texts[312][12:],
        len(texts[312]) - 12,
    )
    assert cleaned.keys() - deduplicated.keys() == {310, 311}
    assert all(
        row == deduplicated[doc_id] and row.kept == "mine"
        for doc_id, row in mixed.items()
    )
    n_german = sum(row.lang == "de" for row in deduplicated.values())
    expected = {"en": n_german * 45 / 20, "de": n_german}
    assert Counter(row.lang for row in mixed.values()) == pytest.approx(
        expected, rel=0.15
    )
    expected = {
        doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for doc_id, row in mixed.items()
    }
    assert {doc_id: row.token_ids for doc_id, row in tokenized.items()} == expected


@pytest.mark.parametrize(
    "given, quality, expected",
    [
        (
            {"en": 180, "de": 80, "fr": 80, "es": 60},
            1,
            {"en": 180, "de": 80, "fr": 80, "es": 60},
        ),
        ({"en": 360, "de": 40}, 0, {"en": 360, "de": 40}),
        ({"en": 900, "de": 100}, 1, {"en": pytest.approx(225, rel=0.15), "de": 100}),
    ],
    ids=["on target", "no language learnt", "one language scarce"],
)
def test_mixing_downsamples_only_as_needed(spark, tmp_path, given, quality, expected):
    rng = random.Random(1)
    languages = list(Counter(given).elements())
    ids = range(len(languages))
    texts = [" ".join(random_words(rng, 60, language)) for language in languages]
    pq.write_table(
        pa.table({"doc_id": ids, "quality": [quality] * len(ids)}),
        tmp_path / "labels.parquet",
    )
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, "lang": languages})
    ).coalesce(2)
    mixed = corpus_pipeline.mix_languages(spark, docs_df, str(tmp_path)).collect()
    assert len({row.doc_id for row in mixed}) == len(mixed)
    assert dict(Counter(row.lang for row in mixed)) == expected


def test_pipeline_handles_empty_tables(spark, tmp_path, sample_dir):
    for file_name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{file_name}").empty_table(),
            tmp_path / file_name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Queries that run each corpus operator with production settings on the tables in a data directory."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    transform,
    when,
)

from tallymart.llm.arrays import list_sizes, python_values
from tallymart.llm.bpe import BpeCodec
from tallymart.llm.html_text import extract_text
from tallymart.llm.jaccard_join import find_near_duplicate_groups
from tallymart.llm.katz import train_and_score
from tallymart.llm.mixing import DomainClassifier, plan_mixture, train_domain_classifier
from tallymart.llm.quality_rules import apply_quality_rules
from tallymart.llm.sharding import assign_shards, shard_for_key
from tallymart.llm.token_files import read_token_files, write_token_files
from tallymart.llm.tokenizing import ids_to_bytes, tokenizer_path
from tallymart.llm.top_k import top_k_inner_products
from tallymart.llm.toxicity import train_toxicity
from tallymart.runtime import broadcast_if_small, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 24
TOXICITY_THRESHOLD = 0.7
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its near-duplicate group at 85% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, removed line count per rule, and ``kept`` flag."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "removed_chars",
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible content of each web page as plain text."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, shard and slot, plus its shard if the shard count grew by one."""
    content = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(docs.withColumn("law", lit("key")), N_SHARDS)
    return sharded.select(
        *docs.columns,
        "law",
        "shard",
        "slot",
        shard_for_key(col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, after quantizing to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    top_matches = top_k_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, exclude_self=True
    )
    return top_matches.withColumnRenamed("item_id", "vec_id")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of the ``held_out`` third are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = model.score(docs, score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score"
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists, decoded in (batch.flatten() for batch in batches):
            binary_columns = map(
                python_values, (ids_to_bytes(id_lists), decoded.cast(pa.binary()))
            )
            hashes = (
                pa.array([hashlib.sha256(value).hexdigest() for value in column])
                for column in binary_columns
            )
            sizes = pa.array(list_sizes(id_lists), pa.int64())
            yield pa.StructArray.from_arrays(
                [sizes, *hashes], ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    round_trip = BpeCodec(spark, tokenizer_path(TOKENIZER_FILE)).round_trip("text")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", compute_digests(round_trip).alias("digests")).select(
        "doc_id", "digests.*"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model, scores = train_and_score(docs, learn_from=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.discounts.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count.

    The mixture targets ``LANGUAGE_WEIGHTS`` at the same size as the input corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    classifier = train_language_classifier(docs, read_table(spark, data_dir, "labels"))
    mixture = plan_mixture(docs, classifier, LANGUAGE_WEIGHTS, max_rate=4.0)
    return mixture.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "n_copies"
    )


def train_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a language classifier on the documents labelled high quality, whose declared language is reliable."""
    trusted_ids = broadcast_if_small(
        labels.filter(col("quality") == 1).select("doc_id")
    )
    return train_domain_classifier(
        docs.join(trusted_ids, "doc_id", "left_semi"),
        list(LANGUAGE_WEIGHTS),
        domain_col="lang",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds

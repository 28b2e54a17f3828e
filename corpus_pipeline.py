"""Pipeline that builds a cleaned, deduplicated, language-balanced and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` table. All
but the last preserve the schema of ``docs``. Stages that run Python UDFs lower the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from tallymart.llm.arrays import ARROW_BATCH_CONF
from tallymart.llm.bpe import BpeCodec
from tallymart.llm.jaccard_join import drop_near_duplicates
from tallymart.llm.mixing import draw_mixture, plan_mixture
from tallymart.llm.quality_rules import apply_quality_rules
from tallymart.llm.queries import (
    LANGUAGE_WEIGHTS,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    train_language_classifier,
    read_table,
)
from tallymart.llm.tokenizing import tokenizer_path
from tallymart.llm.toxicity import train_toxicity
from tallymart.runtime import Workspace, session_settings


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it scores as toxic."""
    _configure_arrow_batch_size(spark)
    scored_df = train_toxicity(docs, read_table(spark, sf_dir, "labels")).score(
        _nest_row(docs)
    )
    return scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate (menus, notices, junk lines) and drop too short, repetitive or mostly boilerplate documents."""
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        apply_quality_rules(_nest_row(docs))
        .filter("kept")
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target language weights. Upsampling would reintroduce duplicates.

    The scarcest language limits the sample size. If the classifier cannot learn any language, all documents are kept.
    """
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    mixture_plan = plan_mixture(
        _nest_row(docs), classifier, LANGUAGE_WEIGHTS, token_share=None, max_rate=1.0
    )
    return draw_mixture(mixture_plan).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 of the decoded text. Null text has no tokens."""
    _configure_arrow_batch_size(spark)
    encoded_df = docs.select(
        "doc_id",
        BpeCodec(spark, tokenizer_path(TOKENIZER_FILE))
        .round_trip("text")
        .alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        size("coded.token_ids").cast("long").alias("n_tokens"),
        "coded.token_ids",
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", clean_lines),
    ("jaccard_join", deduplicate),
    ("mixing", mix_languages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    with session_settings(spark, ARROW_BATCH_CONF):
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*materialized_dfs)
            materialized_dfs = [docs]
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow's off-heap buffers. The setting is not restored, because stages are evaluated lazily."""
    for key, value in ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and a ``row`` struct of all input columns, so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))

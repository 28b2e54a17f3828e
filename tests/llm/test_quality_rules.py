"""Test the quality metrics against a pure Python reference and the line rules on handwritten pages."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from tallymart.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_violated_rule,
)
from tests.builders import bag, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    random_words,
    words,
)

PROSE = "The river rose overnight and closed the lower bridge to all traffic until further notice."
MORE_PROSE = "Ferries took over in the morning, and nobody was late for work that day."


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    small_alphabet_texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    long_texts = [
        " ".join(random_words(rng, 100_000)),
        "spam " * 100_000,
        "line.\n" * 30_000,
        "x" * 500_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_alphabet_texts,
        *long_texts,
        "a a a a a",
        "a a a a a a",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = sorted(
        apply_quality_rules(make_documents_df(spark, texts))
        .select("doc_id", "kept", *columns)
        .collect()
    )
    assert [row[2:] for row in rows] == list(map(measures, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_detects_line_rule_violations(spark):
    expected = {
        PROSE: None,
        'She said: "Not today."': None,
        "河水一夜之间涨了起来。": None,
        f"{PROSE} Either this | or that applies.": None,
        f"{PROSE} {MORE_PROSE} The privacy policy was not the cause.": None,
        "Home | News | Sport | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "Read more...": "navigation",
        "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
        "cheap watches best price": "punctuation",
        "BUY!! NOW!! BEST!! DEAL!!": "punctuation",
    }
    assert (
        dict(
            make_documents_df(spark, list(expected))
            .select("text", first_violated_rule(col("text")))
            .collect()
        )
        == expected
    )


def test_removes_lines_then_filters_documents_by_removed_percent(spark):
    clean_text = f"{PROSE}\r\n \n{MORE_PROSE}\n"
    menu = " | ".join(f"Section {i}" for i in range(12))
    texts = [
        clean_text,
        f"Home | News\n{PROSE}\n\nOk.\n{MORE_PROSE}\nOk.\nTerms of use.\nsale",
        f"{menu}\n{PROSE}",
        None,
    ]
    unchanged, cleaned, mostly_menu, null_doc = sorted(
        apply_quality_rules(make_documents_df(spark, texts)).collect()
    )
    assert (unchanged.clean_text, unchanged.removed_chars, unchanged.kept) == (
        clean_text,
        0,
        True,
    )
    assert (cleaned.clean_text, cleaned.removed_chars, cleaned.kept) == (
        f"{PROSE}\n\nOk.\n{MORE_PROSE}",
        31,
        True,
    )
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    ) == (1, 1, 1)
    assert (mostly_menu.clean_text, mostly_menu.base_failed, mostly_menu.kept) == (
        PROSE,
        False,
        False,
    )
    assert (null_doc.clean_text, null_doc.kept) == ("", False)
    assert (
        apply_quality_rules(
            make_documents_df(spark, texts[2:3]), QualityRules(max_removed_percent=90)
        )
        .first()
        .kept
    )


def test_handles_duplicate_rows_column_collisions_and_empty_tables(spark):
    docs_df = make_documents_df(spark, [PROSE, PROSE], ids=[1, 1]).withColumns(
        {"kept": lit("old"), "lines": lit("mine")}
    )
    assert bag(apply_quality_rules(docs_df), "kept", "lines") == {(True, "mine"): 2}
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_filter_on_kept_evaluates_rules_once_without_udfs_or_shuffle(spark, sample_dir):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).filter("kept")
    assert_no_python_udfs(filtered_df)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("xxhash64") == 1
    )

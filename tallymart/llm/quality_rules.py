"""Line-level quality filtering: remove non-prose lines, then reject documents that had too much text removed.

All rules are row-wise built-in expressions, so there is no shuffle, and the cost per document is at most
O(n log n) in its word count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymart.llm.columns import (
    WHITESPACE,
    let,
    with_struct_fields,
    split_on_whitespace,
)

_NON_WHITESPACE_PATTERN = f"[^{WHITESPACE}]"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"[.!?…:]['\"’”»)\]]*+(?:\s|$)|[。！？؟।]"
_REPEATED_PUNCTUATION_PATTERN = "[!?#*$%&]{2,}"
_MENU_SEPARATOR_PATTERN = r"\||\s[>›·•/]\s"

# Navigation link text, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "read more",
    "sign up",
    "skip to content",
)

# Phrases typical of legal notices, cookie banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line is removed if it averages more than one menu separator or punctuation run per this many characters.
    chars_per_separator: int = 30
    chars_per_run_of_marks: int = 20
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # A line with one of these phrases is boilerplate, unless it is long enough to be a paragraph on the topic.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 160
    max_removed_percent: int = 50
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are computed on the
      raw text. ``base_failed`` flags text that is too short or too repetitive to be worth cleaning.
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the distinct lines
      removed by each rule; later duplicates of a line are always dropped. ``clean_text`` holds the remaining
      lines, including blank ones, and equals the input text if nothing was removed.
    - ``kept`` is true unless ``base_failed`` is set or ``removed_chars`` is too large a share of all line characters.

    Null text is treated as empty: all its metrics are 0 and it is not kept. Rows are evaluated independently,
    so duplicate rows get the same result and empty input gives empty output. Long texts are not truncated.
    Existing columns with the names above are overwritten.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))

    def evaluate_document(word_stats: Column, line_stats: Column) -> Column:
        too_repetitive = (
            100 * word_stats.n_repeat_words
            > rules.max_repeat_percent * word_stats.n_words
        )
        base_failed = (word_stats.n_words < rules.min_words) | too_repetitive
        exceeds_removal_limit = (
            100 * line_stats.removed_chars
            > rules.max_removed_percent * line_stats.line_chars
        )
        rule_cols = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")
        return struct(
            *(
                word_stats[name].alias(name)
                for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")
            ),
            *(
                line_stats[name].alias(name)
                for name in ("n_dup_lines", *rule_cols, "removed_chars", "clean_text")
            ),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_removal_limit).alias("kept"),
        )

    metrics = struct(
        _compute_word_metrics(text, rules).alias("base"),
        _clean_lines(text, rules).alias("lines"),
    )
    return with_struct_fields(
        docs, let(metrics, lambda stats: evaluate_document(stats.base, stats.lines))
    )


def first_violated_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that ``line`` violates (navigation, boilerplate or punctuation), or null if none."""

    def exceeds_density(pattern: str, chars_per_match: int) -> Column:
        return regexp_count(line, lit(pattern)).cast("long") * chars_per_match > length(
            line
        )

    def contains_boilerplate(lowered: Column) -> Column:
        return exists(
            lit(list(rules.boilerplate_phrases)),
            lambda phrase: lowered.contains(phrase),
        )

    is_short = length(line) <= rules.max_notice_chars
    is_nav_label = is_short & btrim(lower(line), lit(" \t\r.!…:»›>")).isin(
        *rules.navigation_labels
    )
    return (
        when(
            is_nav_label
            | exceeds_density(_MENU_SEPARATOR_PATTERN, rules.chars_per_separator),
            "navigation",
        )
        .when(is_short & let(lower(line), contains_boilerplate), "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | exceeds_density(
                _REPEATED_PUNCTUATION_PATTERN, rules.chars_per_run_of_marks
            ),
            "punctuation",
        )
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    # Replace each blank line with a sentinel (newline + index) that no real line equals, so it survives deduplication.
    def mark_blank(line: Column, index: Column) -> Column:
        return when(line.rlike(_NON_WHITESPACE_PATTERN), line).otherwise(
            concat(lit("\n"), index.cast("string"))
        )

    def restore_blank(line: Column) -> Column:
        return when(line.startswith("\n"), "").otherwise(line)

    def check_line(line: Column) -> Column:
        violation = when(~line.startswith("\n"), first_violated_rule(line, rules))
        return struct(restore_blank(line).alias("line"), violation.alias("fault"))

    def summarize(lines: Column, checked: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return (
                size(F.filter(checked, lambda entry: entry.fault == rule))
                .cast("long")
                .alias(f"n_{rule}_lines")
            )

        valid_lines = F.filter(checked, lambda entry: entry.fault.isNull()).line
        line_chars = _array_sum(
            transform(lines, lambda line: length(restore_blank(line)))
        )
        return struct(
            (size(lines) - size(checked)).cast("long").alias("n_dup_lines"),
            *map(count_violations, ("navigation", "boilerplate", "punctuation")),
            line_chars.alias("line_chars"),
            (line_chars - _array_sum(transform(valid_lines, length))).alias(
                "removed_chars"
            ),
            when(size(valid_lines) == size(lines), text)
            .otherwise(array_join(valid_lines, "\n"))
            .alias("clean_text"),
        )

    return let(
        transform(split(text, "\n"), mark_blank),
        lambda lines: let(
            transform(array_distinct(lines), check_line),
            lambda checked: summarize(lines, checked),
        ),
    )


def _compute_word_metrics(text: Column, rules: QualityRules) -> Column:
    return let(
        split_on_whitespace(text),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by duplicate n-grams of length ``width``. N-grams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset).hash for offset in (-1, 1)
            )
            return ngram.hash.eqNullSafe(prev_hash) | ngram.hash.eqNullSafe(next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - width)
    ngram_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, width))
    )
    return (
        when(size(words) > width, let(ngram_hashes, count_from_hashes))
        .otherwise(0)
        .cast("long")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

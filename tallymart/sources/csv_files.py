"""Read and restore the CSV export: a directory with one rate history and any number of numbered transaction files.

A very large file may arrive in parts, ``transactions_batch_4.csv``, ``transactions_batch_4.part1.csv``
and so on, each starting with the header. Files are read as UTF-8 text, so large files are split across
tasks and a malformed line does not affect other lines.
"""

import codecs
import itertools
import json
import logging
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    unhex,
    when,
)

from tallymart.operators.csv_records import extract_headers
from tallymart.operators.frames import union_all
from tallymart.schemas import RATES, TRANSACTIONS, RecordKind
from tallymart.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder

log = logging.getLogger(__name__)

# The source system's file naming conventions, and the number of transaction files it usually sends.
FILE_STEMS = {TRANSACTIONS: "transactions_batch_{file_no}", RATES: "currencies_history"}
FILE_PATTERNS = {
    TRANSACTIONS: "transactions_batch_*.csv",
    RATES: "currencies_history{.csv,.part*.csv}",
}
EXPECTED_FILE_COUNT = 10

_FILE_NO_PATTERN = r"_(-?[0-9]+)(?:\.part[0-9]+)?\.csv$"
_PART_NO_PATTERN = r"\.part([0-9]+)\.csv$"
_LINE_NOS_PER_PART = 1 << 44
_ROWS_PER_TASK = 1 << 33


def read_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all transaction files in ``folder`` as ``file_name``, ``file_no``, ``line_no`` and ``line_text``."""
    return with_line_order(
        _with_file_metadata(
            spark.read.options(**_reader_options(TRANSACTIONS)).text(str(folder))
        )
    )


def read_rates_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rate history with the same schema as ``read_transactions_csv``. ``line_no`` also increases across parts."""
    lines = with_line_order(
        _with_file_metadata(
            spark.read.options(**_reader_options(RATES)).text(str(folder))
        )
    )
    part_no = coalesce(
        regexp_extract("file_name", _PART_NO_PATTERN, 1).try_cast("bigint"), lit(0)
    )
    return lines.withColumn("line_no", part_no * _LINE_NOS_PER_PART + col("line_no"))


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for each input file of ``lines``, reading only its first line."""
    spark = lines.sparkSession
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_file_header(uri: str) -> tuple[str, str]:
        path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        line = hadoop.io.Text()
        reader = hadoop.util.LineReader(
            path.getFileSystem(hadoop_conf).open(path), b"\n"
        )
        try:
            reader.readLine(line)
        finally:
            reader.close()
        return (
            path.getName(),
            bytes(line.copyBytes())
            .removeprefix(codecs.BOM_UTF8)
            .removesuffix(b"\r")
            .hex(),
        )

    with ThreadPoolExecutor() as pool:
        headers_json = json.dumps(dict(pool.map(read_file_header, lines.inputFiles())))
    headers = spark.range(1, numPartitions=1).select(
        explode(from_json(lit(headers_json), "map<string, string>"))
    )
    return headers.select(
        col("key").alias("file_name"), unhex("value").cast("string").alias("header")
    )


def watch_transactions_csv(
    spark: SparkSession, folder: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream lines from transaction files as they arrive. Callers should apply ``with_line_order`` to each micro-batch."""
    options = {
        **_reader_options(TRANSACTIONS),
        **NO_FILE_AGE_LIMIT_OPTIONS,
        "maxFilesPerTrigger": max_files_per_trigger,
    }
    return _with_file_metadata(spark.readStream.options(**options).text(str(folder)))


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that increases monotonically, with gaps, within each file. Must run before any shuffle.

    A task reads no more lines than there are bytes between two splits, so adding its row index
    to the split offset preserves line order.
    """
    task_row_index = monotonically_increasing_id() % _ROWS_PER_TASK
    return lines.withColumn("line_no", 2 * col("split_start") + task_row_index).drop(
        "split_start"
    )


def warn_of_missing_files(
    spark: SparkSession, folder: str, expected_file_count: int
) -> None:
    """Warn about a missing rate history and gaps in transaction file numbers, up to the highest expected or present."""
    export_dir = Folder(spark, folder)
    if not export_dir.holds(FILE_PATTERNS[RATES]):
        log.warning("The rate history is missing from %s", folder)
    matches = (
        re.search(_FILE_NO_PATTERN, path)
        for path in export_dir.find(FILE_PATTERNS[TRANSACTIONS])
    )
    file_numbers = {int(match[1]) for match in matches if match}
    boundaries = sorted(
        {0, *file_numbers, max([expected_file_count, *file_numbers]) + 1}
    )
    for lower, upper in itertools.pairwise(boundaries):
        if upper - lower > 1:
            missing_range = (
                str(lower + 1) if upper - lower == 2 else f"{lower + 1} to {upper - 1}"
            )
            log.warning(
                "Transaction file %s is missing from %s; loading the others",
                missing_range,
                folder,
            )


def restore_csv_files(
    lines: DataFrame, kind: RecordKind, folder: str, part_lines: int | None = None
) -> None:
    """Restore the original CSV files from archived lines (``file_no``, ``line_no``, ``line_text``).

    Writes one file per ``file_no``. If ``part_lines`` is set, files are split into parts spanning that many line numbers.
    A file is published under its final name only after it is fully written.
    """
    # A literal part would be optimized out of the sort order, and the writer would then re-sort without line_no.
    lines_with_part = (
        lines.withColumn("part", col("line_no") * 0)
        if part_lines is None
        else _split_into_parts(lines, part_lines)
    )
    sorted_lines = (
        lines_with_part.repartition("file_no", "part")
        .sortWithinPartitions("file_no", "part", asc_nulls_first("line_no"))
        .drop("line_no")
    )
    export_dir = Folder(lines.sparkSession, folder)
    with export_dir.work_area() as temp_dir:
        sorted_lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
            "file_no", "part"
        ).text(temp_dir.path)
        part_files = sorted(
            (*_parse_file_and_part(path), path)
            for path in temp_dir.find("file_no=*/part=*/part-*")
        )
        for file_no, parts in itertools.groupby(part_files, key=lambda entry: entry[0]):
            stem = FILE_STEMS[kind].format(file_no=file_no)
            for part_no, (_, _, path) in enumerate(parts):
                export_dir.publish(
                    path, f"{stem}.part{part_no}.csv" if part_no else f"{stem}.csv"
                )


def _split_into_parts(lines: DataFrame, part_lines: int) -> DataFrame:
    """Add a ``part`` column and copy the header, with a null ``line_no``, into every part after the first."""
    lines_with_part = lines.withColumn("part", expr(f"line_no div {part_lines}"))
    extra_headers = (
        lines_with_part.select("file_no", "part")
        .distinct()
        .join(extract_headers(lines, "file_no"), "file_no")
        .filter(col("part") > expr(f"header_no div {part_lines}"))
        .select("file_no", "part", col("header").alias("line_text"))
    )
    return union_all([lines_with_part, extra_headers])


def _parse_file_and_part(path: str) -> tuple[int, int]:
    file_no, part = (
        int(partition_dir.partition("=")[2]) for partition_dir in path.split("/")[-3:-1]
    )
    return file_no, part


def _reader_options(kind: RecordKind) -> dict[str, str]:
    return {"pathGlobFilter": FILE_PATTERNS[kind], "lineSep": "\n"}


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    line = col("value")
    return raw_lines.select(
        col("_metadata.file_name").alias("file_name"),
        regexp_extract("_metadata.file_name", _FILE_NO_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_no"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )

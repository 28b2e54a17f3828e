"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.builders import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Tabs\tand\vother\fgaps\r\nbetween  words ",
    "no\u00a0break and\u3000wide\u0085spaces\x1cstay\x00inside",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301e ﬁne",
    "中文没有空格。 😀 👩\u200d👩\u200d👧 𝒳",
    "It's 3.14, isn't it?! We'LL see ~ ~a a~ 's",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWER))


def random_words(rng: random.Random, count: int, prefix: str = "w") -> list[str]:
    """Generate words with a power-law frequency distribution, as in natural language."""
    return [f"{prefix}{int(rng.paretovariate(0.25)) % 100_000}" for _ in range(count)]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))

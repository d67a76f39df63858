"""Small synthetic test corpora and a reference word tokenizer."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vé or an ist pel dü no qua".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "nul\x00byte \x00 and\x1cseparators\x1f \x1f here",
    "no break  and  wide　 \u0085 spaces  \n end",
    "日本語 のテキスト 😀😀 é ́ ÉCOLE ΟΔΟΣ İ",
    "we'll they're I've it's 'll x'l <|endoftext|>.<|endoftext|>a  <|startoftext|> \n\n\nb",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None, fold: bool = False) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing ASCII letters if `fold` is set."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {}),
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, partitioned round-robin to spread adjacent rows across tasks."""
    rows = list(rows)
    reordered_rows = [
        row for offset in range(num_partitions) for row in rows[offset::num_partitions]
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(reordered_rows, num_partitions),
        "doc_id long, text string",
    )

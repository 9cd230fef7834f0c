"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "kept",
    "count",
    "node",
    "block",
    "score",
    "label",
    "copies",
    "length",
    "segment",
    "a.b",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(
    seed: int,
    n_words: int,
    alphabet: str = "abcdefghijklmnop",
    max_word_length: int = 7,
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, max_word_length)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long text; null, negative and reused IDs; and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "12 34 ..."),
        (None, make_random_text(901, 30)),
        (None, None),
        (9005, make_random_text(902, 30)),
        (9005, make_random_text(902, 30)),
        (9005, make_random_text(903, 30)),
        (-(2**62), "École ÉCOLE 漢字 😀 a b \x00"),
        (2**62, make_random_text(904, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns whose names collide with the operators' internal ones."""
    df = create_small_dataframe(spark, rows, schema).coalesce(2)
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

"""Test corpus builders and pure-Python reference implementations for the operators. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from probelake.llm.tables import SCHEMAS
from tests.building import frame

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ne ti ko lu ser man dor é ün ga pe ri so".split()

# Inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\0",
    "É ü 你好 \N{GRINNING FACE}",
    "x" * 20_000,
    "line\r\n" * 3_000,
]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice([""] * 10 + [",", "."]) for word in words
    ).capitalize()


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.getrandbits(30)}"
    return " ".join(words)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER))


def make_shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return frame(spark, SCHEMAS["documents"], rows).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with operator output or intermediate columns, or need escaping."""
    default_names = [
        "id",
        "key",
        "row",
        "rank",
        "size",
        "count",
        "found",
        "scored",
        "fraction",
        "slice",
        "part",
        "a.b`c",
    ]
    return df.withColumns(
        {name: lit("mine") for name in [*default_names, *extra_names]}
    )

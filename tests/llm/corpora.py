"""Helpers for building small test corpora. All words, insults and junk text are synthetic."""

import random
import re
from itertools import product

from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi tu ne ra so vi",
    "bb": "sch ein ber ung tz ach",
    "cc": "é ou ç eau oi è",
}
WORDS = {
    lang: list(map("".join, product(syllables.split(), repeat=3)))
    for lang, syllables in SYLLABLES.items()
}
INSULTS = ["grumblewort", "snotbucket", "dimwhistle"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row size group set digest line leaf number dropped block word host vote weight label rank cell norm"


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(rng.choices(WORDS[language], k=n_words))


def replace_random_words(rng: random.Random, text: str, new_words) -> str:
    """Return the text with randomly chosen words replaced by ``new_words``."""
    words = text.split(" ")
    for word in new_words:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def documents(spark, rows, clashing: bool = True):
    """Build a documents DataFrame from (doc_id, text, lang, source) tuples. Trailing fields are optional."""
    column_names = ("doc_id", "text", "lang", "source")
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            dict(zip(column_names, row), n_chars=row[1] and len(row[1]) or None)
            for row in rows
        ],
    )
    return with_conflicting_columns(docs_df.repartition(3)) if clashing else docs_df


def with_conflicting_columns(df):
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES.split()}
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})

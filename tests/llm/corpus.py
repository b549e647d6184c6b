"""Small test corpora. All prose is synthetic, generated from random syllables."""

import os
import random
import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.llm.rows import WORD_PATTERN
from skyledger.sources.scratch import create_small_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
VOCABULARY = [
    "".join(parts)
    for parts in product(
        "bdfgklmnprstv", "aeiou", "bdfgklmnprstv", "aeiou", ("", "n", "ska")
    )
]

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  words \t",
    "it's 12.5% \r\n of\u00a0the \u3000 rest\x0b\x0c\x1c\x85 ",
    "naïve Straße İstanbul привет 日本語の文 😀👍🏽 e\u0301",
    "a marker ▁ and \0 a null, <|endoftext|> <s> </s> <0x41> ¶",
    "x" * 5000,
    "1" * 5000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "row key size taken shard kept n_words label node star spans ids words shingles host rule a.b".split()


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate deterministic random text with ten words per sentence and three sentences per line."""
    words = random.Random(str(seed)).choices(VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return create_small_dataframe(spark, list(rows), DOCUMENT_SCHEMA).repartition(3)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, (document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def load_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in stored(data_dir, "documents").to_pylist()
    }


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))

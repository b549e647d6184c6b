"""Named queries that run the corpus operators with production settings, given a session and a data directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html), each as ``<name>.parquet``. Tokenizer files are read from ``$TOKENIZER_DIR`` by default.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    transform,
)

from skyledger.llm.licenses import scan_licenses
from skyledger.llm.main_text import with_main_text
from skyledger.llm.mixing import MixConfig, plan_mix
from skyledger.llm.near_duplicates import find_duplicate_clusters
from skyledger.llm.neighbours import find_nearest_neighbours
from skyledger.llm.pii.patterns import PATTERN_KINDS
from skyledger.llm.pii.tagger import Tagger, with_personal_data
from skyledger.llm.quality import evaluate_quality
from skyledger.llm.token_store import TokenStore
from skyledger.llm.unigram import PieceModel, with_piece_ids
from skyledger.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, looks_like_spam
from skyledger.sources.scratch import create_scratch_folder

EOS_TOKEN_ID = 2

# Source weights cycle through 5, 2 and 1. The mix is 1.5 times the corpus size, capped at two epochs.
MIX_CONFIG = MixConfig(
    lambda sources: list(islice(cycle((5, 2, 1)), len(sources))),
    volume=1.5,
    max_epochs=2,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _resolve_tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through a temporary token store and return each one's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark))
    store.write(
        read_table(spark, data_dir, "documents"),
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored = store.documents(as_bytes=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def verified_piece_ids(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and the round-trip check ``restores_text``."""
    model = PieceModel.load(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded = with_piece_ids(documents.select("doc_id", "text"), model)
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "restores_text"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and check that they decode to the original text."""
    return verified_piece_ids(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict under the base rules and its language and source thresholds."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, along with its source's size and target."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), MIX_CONFIG, carry=["doc_id"]
    ).amounts()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted main text of each page and its length."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a similarity threshold of 0.8."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), count=10
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the pattern matches, plus a list of all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = with_personal_data(documents, Tagger.for_corpus(documents))
    tagged = tagged.withColumn("base", F.filter("spans", lambda span: span.by_pattern))
    counts = [
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = sha2(_format_spans(col("base")), 256)
    return tagged.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the spam rate of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, looks_like_spam()
    )

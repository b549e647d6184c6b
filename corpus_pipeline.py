"""Preprocess raw documents into training tokens: filter, deduplicate, mask, mix and encode.

Every stage takes a session, the previous stage's output and the data directory. All but the last return only the
columns of ``documents``. The first stage drops null and empty texts and the second drops duplicate rows, but every
stage also handles such rows, as well as empty input, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.mixing import plan_mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.pii.tagger import Tagger, mask_personal_data
from skyledger.llm.quality import filter_by_quality
from skyledger.llm.queries import MIX_CONFIG, read_table, verified_piece_ids
from skyledger.sources.scratch import materialize, create_scratch_folder, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return filter_by_quality(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped."""
    masked = mask_personal_data(docs.select(*COLUMNS), Tagger.for_corpus(docs))
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source weights. Each document appears zero, one or two times."""
    return plan_mix(docs, MIX_CONFIG, carry=COLUMNS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids and verify that they decode to the original text."""
    return verified_piece_ids(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mix", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages except the
last return the ``documents`` schema and pass extra columns through. See the operators' docstrings for
how nulls, blank text and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.jaccard import drop_near_duplicates
from sitemerge.llm.mixing import mix_documents
from sitemerge.llm.packing import assemble_sequences, pack_documents
from sitemerge.llm.passages import remove_repeated_passages
from sitemerge.llm.quality import keep_good_documents, learn_quality_rules
from sitemerge.llm.queries import MIXTURE, get_default_tokenizer, read_table
from sitemerge.runtime.scratch import release_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base rules or the rules learned from ``labels``."""
    return keep_good_documents(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document and recompute ``n_chars``."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain, language and source weights."""
    return mix_documents(docs, MIXTURE).documents


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return one row per sequence of 2,048 tokens."""
    return assemble_sequences(pack_documents(docs, get_default_tokenizer()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs

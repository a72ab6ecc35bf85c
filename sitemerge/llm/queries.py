"""Predefined corpus jobs that run each operator on a full table with production settings.

The data directory holds one ``<table>.parquet`` per input table: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.llm.archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from sitemerge.llm.chats import format_conversations, thread_messages
from sitemerge.llm.common.tasks import save
from sitemerge.llm.copies import find_copies
from sitemerge.llm.jaccard import jaccard_join
from sitemerge.llm.language_model import train_and_score
from sitemerge.llm.manifests import build_manifest, verify_documents
from sitemerge.llm.mixing import ANY, Mixture, mix_documents
from sitemerge.llm.neighbours import nearest_neighbours
from sitemerge.llm.packing import pack_documents
from sitemerge.llm.passages import cut_passages, find_passages
from sitemerge.llm.quality import judge_documents, learn_quality_rules
from sitemerge.llm.quality.statistics import COUNT_FEATURES
from sitemerge.llm.spelling import (
    count_words,
    group_variants,
    letter_runs,
    respell_documents,
)
from sitemerge.llm.urls import ALLOW, BLOCK, GlobRule, SiteRule, judge_urls
from sitemerge.runtime.scratch import new_scratch_folder

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

# Fallback for URLs that match no site rule: block ad hosts, login and session pages, and non-text files.
GLOB_RULES = tuple(
    GlobRule(BLOCK, pattern)
    for pattern in (
        "ads.**",
        "*.ads.**",
        "ads-**",
        "*.ads-**",
        "**/wp-admin/**",
        "**/login",
        r"**/login\?**",
        r"**\?**sessionid=**",
        "*/**.exe",
        "*/**.zip",
        "*/**.mp?",
    )
)

# Documents have no domain column, so it is derived from the source. All other sources count as open web.
CURATED_SOURCES = tuple(f"src{number}" for number in range(10))

MIXTURE = Mixture(
    levels=(f"if(source IN {CURATED_SOURCES}, 'curated', 'web')", "lang", "source"),
    weights={("curated",): 3, ("web",): 2, (ANY, "en"): 4},
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    verdicts = judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES, GLOB_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them. Set ``output_dir`` to keep the model."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    model_dir = output_dir or new_scratch_folder(spark, "language-model")
    return train_and_score(
        read_table(spark, data_dir, "documents"), is_training, model_dir, order=3
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join(
        documents, shingle_words=4, threshold=0.85, count_links=count_links
    ).documents


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the ``MIXTURE`` weights at the same token count, with one row per sampled occurrence."""
    samples = mix_documents(read_table(spark, data_dir, "documents"), MIXTURE).uses
    return samples.selectExpr(
        "document.doc_id",
        "epoch",
        "path[0] AS domain",
        "document.lang",
        "document.source",
        "document.text",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages and read back each record's metadata. Set ``output_dir`` to keep the packages."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"),
        output_dir or new_scratch_folder(spark, "packages"),
    )
    records = resolve_revisits(
        save(read_records(read_index(packages)).drop("payload"), "records")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in earlier documents, and report their positions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_passages(documents, find_passages(documents)).selectExpr(
        "document.doc_id",
        "size(passages) > 0 AS has_repeats",
        "aggregate(passages, 0L, (total, passage) -> total + passage.end_word - passage.start_word) AS removed_words",
        "passages",
        "text",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with messages in reply order and quoted text removed."""
    return format_conversations(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or get_default_tokenizer(),
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    return judge_documents(documents, rules).select(
        "document.doc_id", *COUNT_FEATURES, "base_failed", "kept", "rule"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one with identical text, keeping the largest id among exact duplicates."""
    return find_copies(read_table(spark, data_dir, "documents"), keep="largest")


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's inclusion proof in the corpus Merkle tree. Set ``output_dir`` to keep the tree."""
    documents = read_table(spark, data_dir, "documents")
    manifest = build_manifest(documents)
    if output_dir:
        manifest.write(output_dir)
    return verify_documents(documents, manifest)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a much more frequent word one edit away, if any."""
    return group_variants(
        count_words(letter_runs(read_table(spark, data_dir, "documents")))
    )


def respelt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with rare spelling variants replaced by their canonical spelling."""
    corrected = respell_documents(
        read_table(spark, data_dir, "documents"), spelling_variants(spark, data_dir)
    )
    return corrected.withColumn("n_chars", F.length("text").cast("long"))

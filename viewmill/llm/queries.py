"""Queries that run each operator with its production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm import byte_bpe, divergence_rules, mixing, sharding, url_filter
from viewmill.llm.columns import fingerprint
from viewmill.llm.embedding_dedup import group_similar_embeddings
from viewmill.llm.jaccard_join import find_jaccard_groups
from viewmill.llm.lexical_search import rank_documents
from viewmill.llm.line_dedup import remove_boilerplate
from viewmill.llm.quality_classifier import fit_quality_model, score_quality
from viewmill.llm.suffix_dedup import remove_duplicate_substrings
from viewmill.sources.scratch import materialise

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split excluded from training. Null ids are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def load_tokenizer_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the multilingual tokenizer model from the given directory, defaulting to ``TOKENIZER_DIR``."""
    return byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
        )
    )


def score_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add quality scores from a model trained on the labels in ``data_dir``, excluding the holdout split."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return score_quality(docs, fit_quality_model(docs, train_labels))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component within its label, at a cosine similarity threshold of 0.98."""
    groups = group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings").select(
            "vec_id", "label", "embedding"
        )
    )
    return groups.select("vec_id", "n_links", "component_id", "kept", "audited_recall")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, divergences from the nearest language, and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    return divergence_rules.evaluate_corpus_quality(docs).drop("lang", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_jaccard_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout split."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(spark, docs, data_dir).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, load_tokenizer_model(), decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards for a source mix with cyclic weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialise(
        mixing.measured(docs).select("doc_id", "source", "size", "draw")
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    shards = F.col("uses.shard").alias("shards")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating identical texts where capacity allows."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = materialise(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.when(F.col("text").isNotNull(), fingerprint("text")).alias("digest"),
        )
    )
    assignments = sharding.assign_shards(
        docs.drop("digest"), sharding.build_star_edges(docs, "digest")
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs).select("doc_id", "text", "n_removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on the URL rules and the aliases the pages declare."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(
        pages.select("page_id", "url"), rules, url_filter.extract_aliases(pages)
    ).drop("url")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeat_free_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )

"""Pipeline from raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage is materialised in the shared folder and read back as the next stage's input, so losing an
executor only recomputes part of one stage. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm import byte_bpe, mixing
from viewmill.llm.columns import WORD_PATTERN, pack_columns, unpack_columns
from viewmill.llm.jaccard_join import drop_near_duplicates
from viewmill.llm.line_dedup import remove_boilerplate
from viewmill.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    score_documents,
    load_tokenizer_model,
)
from viewmill.llm.steps import written_steps
from viewmill.sources.scratch import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Keep all documents if there are no labels.

    Null or empty text is scored as a single empty passage, and long text is scored over all its passages.
    The threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    scored_df = score_documents(
        spark, pack_columns(docs, doc_id="doc_id", text="text"), sf_dir
    )
    return unpack_columns(scored_df.filter(F.col("predicted") == 1))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site lines from all but the first document containing them, and update ``n_chars`` if present.

    Keeping the first occurrence preserves one copy of a syndicated article. A document is dropped if removal
    leaves no words, or only the edited lines of a near duplicate. Null and empty texts are kept, and long
    texts are not truncated. A null source does not count as a site, a null id is never the first occurrence,
    and duplicate rows are treated identically.
    """
    packed_df = pack_columns(docs, doc_id="doc_id", text="text", source="source")
    cleaned_df = remove_boilerplate(packed_df, keep_first=True, mark_remnants=True)
    is_unchanged_or_has_words = (F.col("n_removed_lines") == 0) | F.col("text").rlike(
        WORD_PATTERN
    )
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_columns(
        cleaned_df.filter(is_unchanged_or_has_words & F.col("copy_of").isNull()),
        text="text",
        **length_update
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, comparing texts without truncation.

    The similarity threshold is inclusive, and duplicate rows are reduced to one. Texts that are null or
    contain no words are not grouped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights of 5, 2 and 1, assigned cyclically.

    Texts that are null or contain no words are dropped, and a long text is included if half of it fits the
    budget. A null source is treated as its own source. Duplicate rows are sampled consecutively, and a
    seeded hash breaks ties, so the result is deterministic.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token ids and token count, and whether the text round-trips.

    Null or empty text has no tokens, and long text is not truncated. Duplicate rows are kept and get
    identical token ids.
    """
    encoded_df = byte_bpe.encode(
        docs.select("doc_id", "source", "text"),
        load_tokenizer_model(),
        decode_again=True,
    )
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with written_steps(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))

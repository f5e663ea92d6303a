"""Exact BM25 ranking of a corpus for many query items, using integer scores.

Items are processed in blocks of bounded size. For each block, one corpus scan records every document's
frequencies for the block's terms, and the corpus statistics are aggregated from those. Each task then
builds trees over its documents and searches them against the block's tree, so only its top documents
per item are shuffled. No posting lists are built, so frequent terms cause no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import TokenizedTexts, as_bytes, to_list_array, make_text_udf
from viewmill.llm.dual_tree import TopKDocuments, VectorTree, search
from viewmill.llm.ordering import with_cumulative_offset
from viewmill.llm.steps import written_steps
from viewmill.operators.ranking import POSITION, top_per_group
from viewmill.sources.scratch import materialise

# Terms are runs of ASCII letters, digits and non-ASCII characters. All other bytes map to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Approximate number of (document, term) entries per document tree.
_TREE_COUNTS = 2**18
# Per-item overhead counted toward the block size, in addition to the item's text.
_ITEM_BYTES = 64


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        return np.array(
            [
                math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
                for n in doc_freqs.tolist()
            ]
        )

    def dampings(
        self, doc_lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency, in thousandths, giving half the maximum impact."""
        relative_lengths = (
            self.b_percent * doc_lengths.astype(object) * num_docs // total_length
        )
        return (self.k1_tenths * (100 - self.b_percent + relative_lengths)).astype(
            np.int64
        )

    def impacts(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the maximum."""
        return 10**9 * counts // (1000 * counts + length_norms)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pa.array(
            [raw.translate(_NORMALIZATION_TABLE) for raw in as_bytes(texts)],
            pa.binary(),
        ).view(pa.string())
    )


def _compute_term_frequencies(
    terms: TokenizedTexts, vocab_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted (text index, term id, count) arrays. ``vocab_ids`` maps each distinct term to an id, or -1 to skip it."""
    term_ids = vocab_ids[terms.codes]
    pairs, counts = np.unique(
        (terms.owner << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return ``length`` and the in-vocabulary ``terms`` and their ``counts`` for each document with any tokens."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_counter():
        vocab_index = pd.Index(vocab_broadcast.value)

        def count_terms(texts: pa.Array) -> dict:
            terms = _tokenize(texts)
            doc_idx, term_ids, counts = _compute_term_frequencies(
                terms, vocab_index.get_indexer(as_bytes(terms.vocabulary))
            )
            sizes = np.bincount(doc_idx, minlength=len(texts))
            list_arrays = (
                to_list_array(values.astype(np.int32), sizes)
                for values in (term_ids, counts)
            )
            return {
                "length": terms.counts,
                **dict(zip(("terms", "counts"), list_arrays)),
            }

        return count_terms

    count_udf = make_text_udf(
        make_counter, "length long, terms array<int>, counts array<int>"
    )
    term_counts = docs.select(
        F.col("doc_id").cast("long"), count_udf("text").alias("counted")
    ).select("doc_id", "counted.*")
    return term_counts.where(F.col("length") > 0)


def _order_by_dominant_term(
    owner: np.ndarray, term_ids: np.ndarray, priorities: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return indices that sort vectors by their highest-priority term (a proxy for language or topic), then by size."""
    dominant_terms = np.zeros(len(sizes), np.int64)
    np.maximum.at(dominant_terms, owner, priorities << 32 | term_ids)
    return np.lexsort((sizes, dominant_terms & 0xFFFFFFFF))


def _build_document_trees(
    batch: pa.RecordBatch, scoring: BM25Params, num_docs: int, total_length: int
) -> Iterator[tuple[VectorTree, np.ndarray]]:
    """Yield trees over the batch's documents, each with the document ids of its leaves."""
    tree_ids = (
        np.cumsum(batch["terms"].value_lengths().to_numpy(), dtype=np.int64)
        // _TREE_COUNTS
    )
    for start, size in zip(
        *np.unique(tree_ids, return_index=True, return_counts=True)[1:]
    ):
        chunk = batch.slice(start, size)
        doc_idx = pc.list_parent_indices(chunk["terms"]).to_numpy()
        doc_lengths = chunk["length"].to_numpy()
        term_ids, counts = (
            chunk[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        impacts = scoring.impacts(
            counts, scoring.dampings(doc_lengths, num_docs, total_length)[doc_idx]
        )
        order = _order_by_dominant_term(doc_idx, term_ids, counts, doc_lengths)
        yield VectorTree(np.argsort(order)[doc_idx], term_ids, impacts), chunk[
            "doc_id"
        ].to_numpy()[order]


def _rank_for_block(
    docs: DataFrame, block: pa.Table, k: int, scoring: BM25Params
) -> DataFrame:
    """Return the top ``k`` documents for each ``item`` in a block."""
    terms = _tokenize(block["text"].combine_chunks())
    vocabulary = as_bytes(terms.vocabulary)
    item_idx, term_ids, _ = _compute_term_frequencies(terms, np.arange(len(vocabulary)))
    if not len(term_ids):
        return docs.sparkSession.createDataFrame(
            [], f"item long, doc_id long, score long, {POSITION} int"
        )

    with written_steps(docs.sparkSession) as store:
        term_counts = store(_count_document_terms(docs, vocabulary))
        num_docs, total_length = term_counts.agg(F.count("*"), F.sum("length")).first()
        doc_freq_table = (
            term_counts.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table[
            "count"
        ].to_numpy()
        idf = scoring.weights(doc_freqs, num_docs)[term_ids]
        order = _order_by_dominant_term(
            item_idx, term_ids, idf.max() - idf, terms.counts
        )
        tree = VectorTree(np.argsort(order)[item_idx], term_ids, idf)
        tree_broadcast = docs.sparkSession.sparkContext.broadcast(
            (tree, block["item"].to_numpy()[order])
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_tree, items = tree_broadcast.value
            top_k = TopKDocuments(len(items), k)
            for batch in batches:
                for document_tree, doc_ids in _build_document_trees(
                    batch, scoring, num_docs, total_length
                ):
                    search(item_tree, document_tree, doc_ids, top_k)
            hits = np.nonzero(top_k.scores)
            yield pa.record_batch(
                {
                    "item": items[hits[0]],
                    "doc_id": top_k.ids[hits],
                    "score": top_k.scores[hits],
                }
            )

        searchable_docs = term_counts.where(
            F.col("doc_id").isNotNull() & (F.size("terms") > 0)
        )
        candidates = searchable_docs.mapInArrow(
            search_partition, "item long, doc_id long, score long"
        )
        return materialise(
            top_per_group(candidates, ["item"], [F.desc("score"), F.asc("doc_id")], k)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25Params = BM25Params(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return the top ``k`` ``docs`` for each of the ``items`` (item_id, text) as item_id, rank, doc_id and score.

    A score is the sum, over the item's distinct terms, of each term's IDF times its impact in the document.
    Only A to Z are lowercased. Ties go to the lower ``doc_id``, and zero scores are omitted.
    The driver holds and broadcasts at most ``block_bytes`` of item text plus one item. The corpus is
    scanned once per block, and the block size never affects the result.

    Null text has no terms: such items match nothing, and such documents are excluded from the corpus
    statistics. Documents with a null id count toward the statistics but are never returned. Duplicate
    rows are separate documents or items, and ``item_id`` may be null. Texts are never truncated, and
    other columns are ignored. If either input is empty, so is the result.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    hashed_items = items.select(
        "item_id", text, F.xxhash64("item_id", "text").alias("draw")
    )
    with_offsets = with_cumulative_offset(
        hashed_items, [], "draw", F.octet_length("text") + _ITEM_BYTES
    )
    keyed_items = materialise(
        with_offsets.select("item_id", "text", F.col("offset").alias("item"))
    )
    max_offset = keyed_items.agg(F.max("item")).first()[0] or 0
    blocks = (
        keyed_items.where(F.col("item").between(start, start + block_bytes - 1))
        .select("item", "text")
        .toArrow()
        for start in range(0, max_offset + 1, block_bytes)
    )
    ranked = reduce(
        DataFrame.union, (_rank_for_block(docs, block, k, scoring) for block in blocks)
    )
    return ranked.join(keyed_items, "item").select(
        "item_id", F.col(POSITION).alias("rank"), "doc_id", "score"
    )

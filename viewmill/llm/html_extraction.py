"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

Potentials connect every node to its parent, so evidence propagates both ways: paragraphs make their
container more likely to be the article, and a short line is kept or dropped along with its context.
A text block is kept if its marginal probability of being content is above 0.5.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.batches import as_strings, make_text_udf
from viewmill.llm.columns import with_struct_fields
from viewmill.llm.dom import ARTICLE, BLOCK_TAGS, COMMENTS, FURNITURE, TEXT, ParsedPage
from viewmill.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    Trees,
    compute_state_marginals,
    train,
)

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate([TEXT, *BLOCK_TAGS])}
_BOILERPLATE_TAG_IDS = [
    _TAG_IDS[tag]
    for tag in ("aside", "dialog", "footer", "form", "header", "menu", "nav")
]
# Number of values reserved for each feature in the model's weights.
_VALUES = 64


class PageBatch:
    """A batch of parsed pages stored as one forest, with features for every node."""

    def __init__(self, htmls: Iterable[str]):
        parsed = [ParsedPage(html) for html in htmls]
        sizes = np.array([len(page.nodes) for page in parsed])
        self.starts = np.cumsum(sizes) - sizes
        self.texts = [page.texts for page in parsed]
        parent, depth, tag, *node_stats = zip(
            *(node for page in parsed for node in page.nodes)
        )
        self.root = np.repeat(self.starts, sizes)
        parent = np.array(parent)
        self.trees = Trees(
            np.where(parent < 0, -1, parent + self.root), np.array(depth)
        )
        self.features = self._features(
            np.array([_TAG_IDS[name] for name in tag]), *map(np.array, node_stats)
        )

    def _greatest(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of ``values`` over its page."""
        return np.maximum.reduceat(values, self.starts)[
            np.searchsorted(self.starts, self.root)
        ]

    def _relation(self, marked: np.ndarray) -> np.ndarray:
        """Encode the relation to marked nodes: 0 none on page, 1 unrelated, 2 descendant, 3 ancestor, 4 both or marked."""
        contains_marked = self.trees.gathered(marked) > 0
        return contains_marked[self.root] * (
            1 + (self.trees.inherited(marked) > 0) + 2 * contains_marked
        )

    def _features(
        self,
        tag: np.ndarray,
        hints: np.ndarray,
        text_len: np.ndarray,
        link_len: np.ndarray,
    ) -> np.ndarray:
        trees, is_text = self.trees, tag == _TAG_IDS[TEXT]
        parent = np.where(trees.parent < 0, self.root, trees.parent)
        total_len = trees.gathered(text_len)
        total_link_len = trees.gathered(link_len)
        # If an element contains the title and over a third of all non-link text, boilerplate hints apply to part of it at most.
        has_title = trees.gathered(np.isin(tag, [_TAG_IDS["h1"], _TAG_IDS["main"]])) > 0
        plain_len = total_len - total_link_len
        hints = np.where(
            has_title & (3 * plain_len > plain_len[self.root]), hints & ARTICLE, hints
        )
        likely_boilerplate = np.isin(tag, _BOILERPLATE_TAG_IDS) | (
            hints & (FURNITURE | COMMENTS) > 0
        )
        # Down-weight non-link text for each enclosing element that is likely boilerplate.
        boilerplate_depth = np.minimum(trees.inherited(likely_boilerplate), 20).astype(
            int
        )
        text_score = (text_len - link_len) * 0.02**boilerplate_depth
        subtree_score = trees.gathered(text_score)
        share = subtree_score / np.maximum(subtree_score[self.root], 1e-300)
        container = np.where(tag[parent] == _TAG_IDS["p"], parent[parent], parent)
        container_score = np.bincount(container, text_score, len(tag))
        is_densest = (container_score > 0) & (
            container_score == self._greatest(container_score)
        )
        outside_comments = trees.inherited(hints & COMMENTS > 0) == 0
        columns = [
            tag,
            np.where(is_text, tag[parent], 0),
            hints + 8 * is_text + 16 * (share > 0.5),
            np.isin(tag, _BOILERPLATE_TAG_IDS)
            + 2 * (trees.gathered(tag == _TAG_IDS["h1"]) > 0)
            + 4 * (share > 0.5),
            np.digitize(
                total_link_len / np.maximum(total_len, 1), [0.01, 0.3, 0.6, 0.9]
            )
            + 5 * is_text
            + 10 * (tag == _TAG_IDS["p"]),
            np.digitize(total_len, [1, 25, 80, 250, 1000]) + 6 * is_text,
            np.digitize(share, [0.01, 0.1, 0.5, 0.9]) + 5 * is_text,
            self._relation(outside_comments & (tag == _TAG_IDS["article"]))
            + 5 * self._relation(tag == _TAG_IDS["main"]),
            np.clip(
                boilerplate_depth - self._greatest(boilerplate_depth * is_densest), 0, 2
            )
            + 3 * is_text
            + 6 * outside_comments,
            self._relation(is_densest) + 5 * self._relation(tag == _TAG_IDS["h1"]),
        ]
        return np.column_stack(columns) + _VALUES * np.arange(len(columns))

    def states(self, main_texts: Iterable[str]) -> np.ndarray:
        """Derive each node's state label from its page's main text, given as one line per block."""
        is_main_text = np.zeros(len(self.root), bool)
        for start, texts, main_text in zip(self.starts, self.texts, main_texts):
            lines = set(main_text.split("\n"))
            is_main_text[
                [start + node for node, text in texts.items() if text in lines]
            ] = True
        block_counts = self.trees.gathered(is_main_text)
        # The article is the deepest element that contains all of the main text.
        contains_all = (
            (block_counts > 0)
            & (block_counts == block_counts[self.root])
            & ~is_main_text
            & (self.trees.parent >= 0)
        )
        states = np.where(block_counts > 0, CONTENT, BOILERPLATE)
        states[self.trees.parent[contains_all]] = FRAME
        return states

    def main_texts(self, model: np.ndarray) -> list[str]:
        is_content = (
            compute_state_marginals(model, self.trees, self.features)[:, CONTENT] > 0.5
        ).tolist()
        return [
            "\n".join(text for node, text in texts.items() if is_content[start + node])
            for start, texts in zip(self.starts.tolist(), self.texts)
        ]


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_bytes: int = 16 * 2**20
) -> np.ndarray:
    """Learn the potentials from pages with ``html`` and their main ``text``, one line per block.

    Training uses a hash-based sample of whole pages, which stops at ``max_pages`` or once the total
    size reaches ``max_bytes``. Rows with a null are ignored. Raises ValueError if no rows remain.
    """
    order = (F.xxhash64("html"), "text")
    bytes_before = F.sum(F.octet_length("html")).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    sample = (
        labelled_pages.select("html", "text").dropna().orderBy(*order).limit(max_pages)
    )
    examples = (
        sample.withColumn("before", F.coalesce(bytes_before, F.lit(0)))
        .filter(F.col("before") < max_bytes)
        .collect()
    )
    if not examples:
        raise ValueError("there is no labelled page to learn from")
    pages = PageBatch(example.html for example in examples)
    states = pages.states(example.text for example in examples)
    return train(pages.trees, pages.features, states, _VALUES * pages.features.shape[1])


def extract_main_text(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``text``, the article extracted from each full ``html`` page, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are trimmed and joined with newlines in document order. ``<br>`` ends a block. A null or empty page,
    or one without an article, gives an empty string; malformed markup is parsed on a best-effort basis.

    Rows are processed independently, so duplicates are preserved. A block with a probability of exactly
    0.5 is dropped. Other columns pass through unless an output column has the same name. Empty input
    gives empty output. No shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        texts = PageBatch(as_strings(htmls)).main_texts(model)
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages, make_text_udf(lambda: extract_batch, "text string, n_chars long")("html")
    )

"""Near-duplicate embedding detection, using one HNSW index per shard of each label.

Identical vectors are first collapsed into one node. Each label's nodes are hash-partitioned into shards
of bounded size, and each shard's index is materialised. A task then loads an index once and streams
query shards through it: the index's own shard, and the half of the label's shards that precede it on a
ring. This covers each pair exactly once and balances the load across indexes. The beam is widened until
recall checks against brute force pass. Tasks emit link counts and a spanning forest, never the pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.llm.columns import fingerprint, pack_columns, unpack_columns
from viewmill.llm.hnsw import DEGREE, UnionFind, Graph, RangeSearch
from viewmill.llm.steps import written_steps
from viewmill.operators.components import connected_components
from viewmill.sources.scratch import materialise

_INITIAL_BEAM_WIDTH = 16
_RECALL_SAMPLE_SIZE = 256
# Cap on vector components per shard (128 MB of doubles), so higher dimensions give smaller shards.
_VALUES_PER_SHARD = 2**24
_NODES_SCHEMA = "node binary, family binary, shard long, shards long, copies long"
_SEARCH_RESULTS_SCHEMA = "node binary, root binary, n_links long, recall double"


def _normalize_vectors(nodes: pa.Table) -> np.ndarray:
    vectors = (
        nodes["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(nodes), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_index(nodes: pa.Table) -> pa.Table:
    """Add each node's HNSW ``links``, concatenated across layers. Nodes are indexed in fingerprint order."""
    nodes = nodes.drop_columns("cell").sort_by("node")
    layers = Graph.build(_normalize_vectors(nodes)).layers
    links = [
        np.concatenate([layer[node] for layer in layers if node < len(layer)])
        for node in range(len(nodes))
    ]
    return nodes.append_column("links", pa.array(links, pa.list_(pa.int32())))


def _layers(nodes: pa.Table) -> list[np.ndarray]:
    links = nodes["links"].combine_chunks()
    width = 2 * DEGREE
    rows = links.flatten().to_numpy().reshape(-1, width)
    layer_counts = links.value_lengths().to_numpy() // width
    offsets = np.cumsum(layer_counts) - layer_counts
    return [
        rows[offsets[layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]


class _LoadedShard:
    """A shard's in-memory index, with the link counts and components accumulated for its members."""

    def __init__(self, members: pa.Table, threshold: float, min_recall: float):
        self._names = members["node"]
        self._copies = members["copies"].to_numpy()
        vectors = _normalize_vectors(members)
        self._search = RangeSearch(vectors, _layers(members), threshold)
        self._links = np.zeros(len(members), np.int64)
        self._forest = UnionFind(len(members))
        self._beam = _INITIAL_BEAM_WIDTH
        self._recall = 1.0
        self._min_recall = min_recall
        self.audit(self._search.probes(_RECALL_SAMPLE_SIZE))
        self.audit(vectors[:_RECALL_SAMPLE_SIZE])
        for query, member in self._search.links(
            vectors, self._beam, np.arange(len(members))
        ):
            query, member = query[query < member], member[query < member]
            np.add.at(self._links, query, self._copies[member])
            np.add.at(self._links, member, self._copies[query])
            self._forest.unite(query, member)

    def audit(self, queries: np.ndarray) -> None:
        """Double the beam width until recall on ``queries`` meets the target or the search becomes brute force."""
        while (
            recall := self._search.recall(queries, self._beam)
        ) < self._min_recall and self._beam < len(self._links):
            self._beam *= 2
        self._recall = min(self._recall, recall)

    def answer(self, query_shard: pa.Table) -> list[pa.RecordBatch]:
        """Return search results for another shard's nodes, unioning each node's matches and using one as its root."""
        copies = query_shard["copies"].to_numpy()
        link_counts = np.zeros(len(query_shard), np.int64)
        roots = np.full(len(query_shard), -1)
        for query, member in self._search.links(
            _normalize_vectors(query_shard), self._beam
        ):
            np.add.at(link_counts, query, self._copies[member])
            np.add.at(self._links, member, copies[query])
            roots[query] = np.where(roots[query] < 0, member, roots[query])
            self._forest.unite(roots[query], member)
        return self._findings(query_shard["node"], link_counts, roots)

    def own_findings(self) -> list[pa.RecordBatch]:
        """Return the results for this shard's members. Call after all query shards have been processed."""
        return self._findings(
            self._names, self._links, self._forest.find(np.arange(len(self._links)))
        )

    def _findings(
        self, node_ids: pa.ChunkedArray, link_counts: np.ndarray, roots: np.ndarray
    ) -> list[pa.RecordBatch]:
        linked = np.flatnonzero(link_counts)
        columns = {
            "node": node_ids.take(linked),
            "root": self._names.take(roots[linked]),
            "n_links": link_counts[linked],
        }
        return pa.table(
            {**columns, "recall": np.full(len(linked), self._recall)}
        ).to_batches()


def _route_queries_to_shards(graphs: DataFrame) -> DataFrame:
    """Replicate each node to every graph it queries, sorted by graph and ring distance (``step``).

    Step 0 is the graph's own shard, and the only step that carries ``links``. When two shards are
    opposite each other on the ring, the lower-numbered one queries the other.
    """
    shard = F.col("shard")
    num_shards = F.col("shards")
    step = F.col("step")
    max_step = F.floor(
        F.when(2 * shard < num_shards, num_shards).otherwise(num_shards - 1) / 2
    )
    return (
        graphs.withColumn(
            "step", F.explode(F.sequence(F.lit(0).cast("long"), max_step))
        )
        .withColumn("graph", fingerprint("family", (shard + step) % num_shards))
        .select(
            "graph",
            "step",
            "node",
            "copies",
            "vector",
            F.when(step == 0, F.col("links")).alias("links"),
        )
        .repartition("graph")
        .sortWithinPartitions("graph", "step")
    )


def _group_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a batch stream by consecutive values of ``column``. Each group must be consumed before the next."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (
                batch.slice(start, end - start) for start, end in pairwise([0, *ends])
            )

    return (
        group
        for _, group in groupby(iter_slices(), lambda chunk: chunk[column][0].as_py())
    )


def _search_shards(
    visits: Iterator[pa.RecordBatch], threshold: float, min_recall: float
) -> Iterator[pa.RecordBatch]:
    """Yield a link count and root for each linked node of each graph. Holds two shards in memory at a time."""
    for graph in _group_batches_by_column(visits, "graph"):
        shards = (
            pa.Table.from_batches(list(group)).sort_by("node")
            for group in _group_batches_by_column(graph, "step")
        )
        index = _LoadedShard(next(shards), threshold, min_recall)
        for i, query_shard in enumerate(shards):
            # Nodes are sharded by hash, so the first query shard is a representative sample.
            if i == 0:
                index.audit(_normalize_vectors(query_shard[:_RECALL_SAMPLE_SIZE]))
            yield from index.answer(query_shard)
        yield from index.own_findings()


def _is_valid_embedding(label: Column, vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    min_recall: float = 0.99,
    shard_size: int = 65536,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the connected component's minimum ``vec_id``) and ``kept`` to every row.

    Two rows are linked if they share a ``label`` and their ``embedding``s have a cosine similarity of at
    least ``threshold``, in double precision. There are no false positives, and ``audited_recall`` is the
    minimum recall of the searches that found a row's links. A shard holds about ``shard_size`` distinct
    vectors, or fewer at high dimensions. Each vector is sent to half of its label's graphs, so the cost
    of a label is quadratic in its shard count.

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a null or
    non-finite value. Vectors of different dimensions never link. Duplicate rows link to each other, and
    rows that share an id are each evaluated on their own vector. A null id is never used as a component
    id and is never kept. Other columns pass through unless an output column has the same name. Empty
    input gives empty output.
    """
    label = F.col("label")
    vector = F.col("embedding").cast("array<double>")
    node_key = F.when(_is_valid_embedding(label, vector), fingerprint(label, vector))
    blocking_key = fingerprint(label, F.size(vector))
    # Upcast floats to doubles only inside the tasks, which halves storage and shuffle size.
    storage_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    stored_vector = F.col("embedding").cast(storage_type).alias("vector")
    with written_steps(vectors.sparkSession) as store:
        distinct_vectors = store(
            vectors.select(
                "vec_id",
                node_key.alias("node"),
                blocking_key.alias("family"),
                stored_vector,
            )
            .filter(F.col("node").isNotNull())
            .groupBy("node", "family")
            .agg(
                F.count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
                F.first("vector").alias("vector"),
            )
        )
        num_shards = F.ceil(
            F.greatest(
                F.count("*") / shard_size, F.sum(F.size("vector")) / _VALUES_PER_SHARD
            )
        )
        shard_counts = store(
            distinct_vectors.groupBy("family").agg(num_shards.alias("shards"))
        )
        graphs = store(
            distinct_vectors.join(shard_counts, "family")
            .select(
                "node",
                "family",
                F.pmod(F.xxhash64("node"), "shards").alias("shard"),
                "shards",
                "copies",
                "vector",
            )
            .withColumn("cell", fingerprint("family", "shard"))
            .groupBy("cell")
            .applyInArrow(
                _build_shard_index,
                f"{_NODES_SCHEMA}, vector {storage_type}, links array<int>",
            )
        )
        search = partial(_search_shards, threshold=threshold, min_recall=min_recall)
        results = store(
            _route_queries_to_shards(graphs).mapInArrow(search, _SEARCH_RESULTS_SCHEMA)
        )

        link_counts = results.groupBy("node").agg(
            F.sum("n_links").alias("n_links"), F.min("recall").alias("recall")
        )
        components = connected_components(
            results.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        nodes = store(
            distinct_vectors.join(link_counts, "node", "left")
            .join(components, "node", "left")
            .select(
                "node",
                "least_id",
                "recall",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component", "node").alias("component"),
            )
        )
        component_ids = store(
            nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
        )
        groups = materialise(
            nodes.join(component_ids, "component").select(
                "node", "n_links", "component_id", "recall"
            )
        )

    rows = pack_columns(vectors, vec_id="vec_id", node=node_key).join(
        groups, "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return unpack_columns(
        rows,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=F.coalesce(F.col("vec_id") == component_id, F.lit(False)),
        audited_recall="recall",
    )

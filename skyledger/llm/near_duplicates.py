"""Group near-duplicate documents using a chosen-path set similarity join on MinHash sketches.

1. Documents with identical shingle sets are deduplicated to the lowest id, so copies add no further work.
2. Each distinct set descends the trees of a :class:`ChosenPathForest`. Only documents that share a node
   remain candidates.
3. Each candidate is assigned to a cluster (``family``) keyed by the lowest id it shares a node with, and
   clusters are compared exactly, block by block. Large components that still share a node then compare a
   few representatives. This links most of a large group of near duplicates with work linear in its size.
4. A node whose members are all in one component is resolved. Large unresolved nodes with no dominant
   component are split further. In the rest, members that are not yet linked are compared exhaustively:
   first by sketch, then by full shingle set if the sketches match.

Exact comparisons run in tiles: a bounded block of documents plus a bounded number of documents that probe
it. A tile emits only enough edges to connect its documents, so the full list of pairs is never shuffled and
no task holds an entire group. Per-group totals use an aggregate and join, so Spark can split skewed groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import counts_to_offsets
from skyledger.llm.batches import (
    SLICE_BYTES,
    Columns,
    records_to_binary,
    binary_to_records,
    select_valid_docs,
    map_batches,
    map_texts,
    slice_by_size,
    to_valid_utf8,
)
from skyledger.llm.checkpoints import checkpoint_and_clean_shuffles
from skyledger.llm.chosen_path import INITIAL_DEPTH, ChosenPathForest
from skyledger.llm.components import connected_components, relabel_by_component
from skyledger.llm.shingles import SKETCH_SIZE, TOKEN_DTYPE, ShingleSets
from skyledger.operators.joins import null_safe_join, with_totals

MAX_BLOCK_DOCS = 256
MAX_BLOCK_SHINGLES = 200_000
LEVELS_PER_PASS = 3
_LARGE_PER_BLOCK = 8
_SKETCHES_PER_SLICE = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    recall: float = 0.999,
    block_docs: int = MAX_BLOCK_DOCS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    Every link is verified against the full sets. A pair exactly at the threshold is found with probability
    at least ``recall``, and more similar pairs with higher probability.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    connected component) and ``kept``. Texts that are null or contain no words have no shingles and are never
    linked; long texts are not truncated. Rows with the same id are deduplicated, keeping the text with the
    lowest hash. Rows with a null id are dropped, other columns are ignored, and empty input produces empty
    output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    forest = ChosenPathForest(threshold, recall)
    verify_links = partial(
        _verify_candidate_links, shingle_words=shingle_words, threshold=threshold
    )
    texts = select_valid_docs(docs).withColumn("version", F.xxhash64("text"))

    sketches = checkpoint_and_clean_shuffles(_compute_sketches(texts, shingle_words))
    distinct_sketches = sketches.where(F.col("sketch").isNotNull())
    members = checkpoint_and_clean_shuffles(
        _filter_shared_nodes(
            _descended(distinct_sketches, forest, range(INITIAL_DEPTH))
        )
    )
    candidates = checkpoint_and_clean_shuffles(
        _get_candidate_docs(members, distinct_sketches, texts, block_docs)
    )

    components = connected_components(verify_links(_build_cluster_tiles(candidates)))
    representatives = checkpoint_and_clean_shuffles(
        _select_representatives(members, components, block_docs)
    )
    if not representatives.isEmpty():
        components = connected_components(
            components.union(
                verify_links(
                    _build_representative_tiles(representatives, candidates, block_docs)
                )
            )
        )

    assignments = checkpoint_and_clean_shuffles(
        _assign_components_and_blocks(candidates, components, block_docs)
    )
    probes = checkpoint_and_clean_shuffles(
        _visits(
            _find_unresolved_leaves(members, assignments, forest, block_docs),
            assignments,
            forest,
            block_docs,
        )
    )
    merged_components = connected_components(
        verify_links(_build_probe_tiles(probes, assignments, candidates, block_docs))
    )

    labeled = sketches.select(
        "doc_id", "n_shingles", F.col("first_id").alias("component_id")
    )
    labeled = relabel_by_component(
        relabel_by_component(labeled, "component_id", components),
        "component_id",
        merged_components,
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    return labeled.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the lowest-id document in each group from :func:`find_near_duplicate_groups`."""
    canonical_docs = find_near_duplicate_groups(docs, shingle_words, threshold).where(
        "kept"
    )
    rows = docs.select(
        "doc_id",
        F.xxhash64(to_valid_utf8("text")).alias("version"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return (
        rows.join(canonical_docs, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``sketch`` and ``first_id``, the lowest id with the same shingle set.

    ``sketch`` is null unless the document is its own ``first_id`` and has shingles.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        row_offsets = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_shingles": shingle_sets.sizes,
            "digest": records_to_binary(shingle_sets.digests(), 2 * row_offsets),
            "sketch": records_to_binary(
                shingle_sets.sketches(), SKETCH_SIZE * row_offsets
            ),
        }

    sketches = map_texts(
        texts,
        sketch_batch,
        "doc_id long, version long, n_shingles long, digest binary, sketch binary",
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    sketches = checkpoint_and_clean_shuffles(
        sketches.withColumn("place", row_number).where("place = 1")
    )
    has_shingles = F.col("n_shingles") > 0
    return with_totals(sketches, "digest", first_id=F.min("doc_id")).select(
        "doc_id",
        "version",
        "n_shingles",
        F.when(has_shingles, F.col("first_id"))
        .otherwise(F.col("doc_id"))
        .alias("first_id"),
        F.when(
            has_shingles & (F.col("doc_id") == F.col("first_id")), F.col("sketch")
        ).alias("sketch"),
    )


def _descended(
    members: DataFrame, forest: ChosenPathForest, levels: range, *carried: str
) -> DataFrame:
    """Return the nodes each document reaches by descending ``levels``, from its ``node`` or (at level 0) every root."""
    roots = forest.roots()
    passthrough_cols = ("doc_id", *carried)

    def descend(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), _SKETCHES_PER_SLICE):
            chunk = batch.slice(start, _SKETCHES_PER_SLICE)
            if levels.start:
                rows, nodes = np.arange(len(chunk)), chunk["node"].to_numpy().view(
                    np.uint64
                )
            else:
                rows, nodes = np.repeat(np.arange(len(chunk)), len(roots)), np.tile(
                    roots, len(chunk)
                )
            rows, nodes = forest.descend(
                _decode_sketches(chunk["sketch"]), rows, nodes, levels
            )
            yield {"node": nodes.view(np.int64)} | {
                name: chunk[name].take(rows) for name in passthrough_cols
            }

    projected = members.select(
        "sketch", *passthrough_cols, *(["node"] if levels.start else [])
    )
    return map_batches(
        projected,
        descend,
        ", ".join(f"{name} long" for name in ("node", *passthrough_cols)),
    )


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Keep the members of nodes with more than one document, adding each node's lowest id as ``least_id``."""
    id_ranges = members.groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("greatest_id")
    )
    return null_safe_join(
        members, id_ranges.where("least_id < greatest_id").drop("greatest_id"), ["node"]
    )


def _get_candidate_docs(
    members: DataFrame, distinct_sketches: DataFrame, texts: DataFrame, block_docs: int
) -> DataFrame:
    """Return documents that share a node, with their text, cluster (``family``) and block within it (``home``)."""
    clusters = members.groupBy("doc_id").agg(F.min("least_id").alias("family"))
    candidates = _assign_blocks(
        distinct_sketches.drop("first_id").join(clusters, "doc_id"),
        "family",
        "home",
        block_docs,
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy("home")
    )
    return (
        candidates.join(texts, ["doc_id", "version"])
        .withColumn("place", row_number)
        .where("place = 1")
    )


def _assign_blocks(
    docs: DataFrame, group: str, name: str, block_docs: int
) -> DataFrame:
    """Hash-partition each group into blocks sized by document and shingle count.

    Adds ``group_size`` and a block id column called ``name``.
    """
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / MAX_BLOCK_SHINGLES)
    )
    docs_with_totals = with_totals(
        docs, group, blocks=n_blocks, group_size=F.count("*")
    )
    return docs_with_totals.withColumn(
        name, F.xxhash64(group, _hash_bucket("doc_id", F.col("blocks")))
    ).drop("blocks")


def _hash_bucket(key: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_buckets)


def _build_cluster_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per ``home`` block, including the cluster's key document to connect the cluster's blocks."""
    tile_members = candidates.select(
        F.col("home").alias("tile"),
        F.explode(F.array("doc_id", "family")).alias("doc_id"),
    )
    return (
        tile_members.distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
        .withColumn("component", F.col("doc_id"))
    )


def _select_representatives(
    members: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Select one member per large component in each node that contains several. The selection varies by node.

    A cluster's key document may be a false positive that shared a node by chance, in which case it has not
    connected the cluster's blocks.
    """
    representative = F.min_by("doc_id", F.xxhash64("node", "doc_id")).alias("doc_id")
    grouped = members.join(components.toDF("doc_id", "component"), "doc_id").groupBy(
        "node", "component"
    )
    large_components = grouped.agg(F.count("*").alias("n"), representative).where(
        F.col("n") * _LARGE_PER_BLOCK >= block_docs
    )
    return (
        with_totals(large_components, "node", rivals=F.count("*"))
        .where("rivals > 1")
        .select("node", "component", "doc_id")
    )


def _build_representative_tiles(
    representatives: DataFrame, candidates: DataFrame, block_docs: int
) -> DataFrame:
    representative_docs = checkpoint_and_clean_shuffles(
        representatives.join(
            candidates.select("doc_id", "n_shingles", "text"), "doc_id"
        )
    )
    return _assign_blocks(representative_docs, "node", "tile", block_docs)


def _assign_components_and_blocks(
    candidates: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Assign each candidate its current ``component`` and a new ``block``, giving large components their own blocks."""
    labeled = candidates.select(
        "doc_id",
        "n_shingles",
        "sketch",
        "family",
        "home",
        F.col("doc_id").alias("component"),
    )
    labeled = relabel_by_component(labeled, "component", components)
    large_components = (
        components.groupBy(F.col("component_id").alias("component"))
        .count()
        .where(F.col("count") >= block_docs)
    )
    group_key = F.when(F.col("count").isNull(), F.col("family")).otherwise(
        F.bitwise_not("component")
    )
    grouped = checkpoint_and_clean_shuffles(
        labeled.join(large_components, "component", "left").withColumn(
            "group", group_key
        )
    )
    return _assign_blocks(grouped, "group", "block", block_docs).drop(
        "family", "count", "group"
    )


def _find_unresolved_leaves(
    members: DataFrame, standing: DataFrame, forest: ChosenPathForest, block_docs: int
) -> DataFrame:
    """Split large nodes repeatedly and return the members of leaves that may still contain undiscovered links.

    A node stops splitting when it is small. It also stops when one component makes up at least half of it, or
    it retains over half of its parent's members: they are then so similar that comparing them is cheaper than
    splitting further.
    """
    leaves = []
    members = members.withColumn("parent_size", F.lit(None).cast("long"))
    is_mixed = F.expr(
        "2 * main_size < size AND (parent_size IS NULL OR 2 * size <= parent_size)"
    )
    should_split = (F.col("size") > block_docs) & is_mixed
    for depth in count(INITIAL_DEPTH, LEVELS_PER_PASS):
        nodes = checkpoint_and_clean_shuffles(
            _find_unresolved_nodes(
                members.select("node", "doc_id", "parent_size"), standing
            )
        )
        leaves.append(nodes.where(~should_split))
        if nodes.where(should_split).isEmpty():
            return reduce(DataFrame.union, leaves)
        nodes_to_split = (
            nodes.where(should_split)
            .withColumn("parent_size", F.col("size"))
            .join(standing, "doc_id")
        )
        members = checkpoint_and_clean_shuffles(
            _descended(
                nodes_to_split,
                forest,
                range(depth, depth + LEVELS_PER_PASS),
                "parent_size",
            )
        )


def _find_unresolved_nodes(members: DataFrame, standing: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components and multiple ``home`` blocks.

    Adds the node's ``size``, its largest component (``main``) and that component's ``main_size``.
    """
    labeled = members.join(standing.select("doc_id", "component", "home"), "doc_id")
    component_stats = labeled.groupBy("node", "component").agg(
        F.count("*").alias("n"),
        F.min("home").alias("least_home"),
        F.max("home").alias("greatest_home"),
    )
    node_stats = component_stats.groupBy("node").agg(
        F.sum("n").alias("size"),
        F.max("n").alias("main_size"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
        (F.min("least_home") < F.max("greatest_home")).alias("spans_homes"),
    )
    unresolved = node_stats.where(
        F.col("spans_homes") & (F.col("main_size") < F.col("size"))
    )
    return null_safe_join(members, unresolved.drop("spans_homes"), ["node"])


def _visits(
    leaves: DataFrame, standing: DataFrame, forest: ChosenPathForest, block_docs: int
) -> DataFrame:
    """Compare sketches within each leaf and return probes: each ``block`` a document needs an exact comparison with.

    Each leaf is split into buckets, with minority components first and the main component after them. A
    minority bucket is paired with every bucket, while main-component buckets are never paired with each
    other. Bucketing by block ensures that a leaf emits each probe only once.
    """
    n_minority_buckets = F.ceil((F.col("size") - F.col("main_size")) / block_docs)
    n_main_buckets = F.when(
        F.col("size") > block_docs, F.ceil(F.col("main_size") / block_docs)
    ).otherwise(0)
    in_minority_bucket = (F.col("component") != F.col("main")) | (n_main_buckets == 0)
    bucket = F.when(
        in_minority_bucket, _hash_bucket("block", n_minority_buckets)
    ).otherwise(n_minority_buckets + _hash_bucket("block", n_main_buckets))
    n_paired_buckets = F.when(
        in_minority_bucket, n_minority_buckets + n_main_buckets
    ).otherwise(n_minority_buckets)
    replicated = leaves.join(standing, "doc_id").select(
        "node",
        bucket.alias("own"),
        F.explode(F.sequence(F.lit(0), n_paired_buckets - 1)).alias("other"),
        F.struct(bucket.alias("part"), *standing.columns).alias("member"),
    )
    by_bucket_pair = replicated.groupBy(
        "node", F.least("own", "other"), F.greatest("own", "other")
    )
    member_lists = by_bucket_pair.agg(F.collect_list("member").alias("members")).select(
        "members"
    )
    match_batch = partial(_match_sketches, least=forest.least_agreement)
    return map_batches(
        member_lists, match_batch, "block long, doc_id long, n_shingles long"
    ).distinct()


def _match_sketches(batch: pa.RecordBatch, least: int) -> Iterator[Columns]:
    """Emit probes for pairs not yet linked or compared whose sketches match in ``least`` or more positions.

    The document from the smaller group probes the other document's block.
    """
    members, offsets = _flatten_struct_lists(batch["members"])
    components, home_blocks, blocks, buckets = (
        members[name].to_numpy() for name in ("component", "home", "block", "part")
    )
    ranks = np.argsort(np.lexsort((blocks, members["group_size"])))
    sketches = _decode_sketches(members["sketch"])
    for start, stop in pairwise(offsets.tolist()):
        rows = start + np.argsort(ranks[start:stop])
        needs_comparison = (components[rows, None] != components[rows]) & (
            home_blocks[rows, None] != home_blocks[rows]
        )
        if np.ptp(buckets[rows]):
            needs_comparison &= buckets[rows, None] != buckets[rows]
        pairs = np.argwhere(np.triu(needs_comparison))
        target_blocks, row_to_target = np.unique(blocks[rows], return_inverse=True)
        probe_mask = np.zeros((len(rows), len(target_blocks)), bool)
        for left, right in np.array_split(
            pairs.T, len(pairs) // _SKETCHES_PER_SLICE + 1, axis=1
        ):
            is_match = (sketches[rows[left]] == sketches[rows[right]]).sum(
                axis=1, dtype=np.uint8
            ) >= least
            probe_mask[left[is_match], row_to_target[right[is_match]]] = True
        probe_idx, target_idx = np.nonzero(probe_mask)
        if len(probe_idx):
            probe_docs = members.select(["doc_id", "n_shingles"]).take(rows[probe_idx])
            yield {
                "block": target_blocks[target_idx],
                "doc_id": probe_docs["doc_id"],
                "n_shingles": probe_docs["n_shingles"],
            }


def _build_probe_tiles(
    probes: DataFrame, standing: DataFrame, candidates: DataFrame, block_docs: int
) -> DataFrame:
    """Partition each block's probes into tiles and replicate the block's own documents into each of them."""
    probe_docs = _assign_blocks(probes, "block", "tile", block_docs)
    target_docs = null_safe_join(
        probe_docs.select("block", "tile").distinct(),
        standing.select("block", "doc_id"),
        ["block"],
    )
    tile_members = (
        probe_docs.select("tile", "doc_id")
        .union(target_docs.select("tile", "doc_id"))
        .distinct()
    )
    labeled = tile_members.join(standing.select("doc_id", "component"), "doc_id")
    return checkpoint_and_clean_shuffles(labeled).join(
        candidates.select("doc_id", "text"), "doc_id"
    )


def _verify_candidate_links(
    tiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compare full shingle sets within each tile and link each component to the lowest one it connects to there."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        members, offsets = _flatten_struct_lists(batch["members"])
        tile_bytes = np.diff(
            counts_to_offsets(pc.binary_length(members["text"]).to_numpy())[offsets]
        )
        for chunk in slice_by_size(tile_bytes, SLICE_BYTES):
            rows = members[offsets[chunk.start] : offsets[chunk.stop]]
            shingle_sets, components = (
                ShingleSets.of(rows["text"], shingle_words),
                rows["component"].to_numpy(),
            )
            tile_ranges = pairwise(
                (offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]).tolist()
            )
            min_labels = np.concatenate(
                [
                    _propagate_min_labels(
                        shingle_sets.part(a, b).similar(exact_threshold),
                        components[a:b],
                    )
                    for a, b in tile_ranges
                ]
            )
            yield {
                "a": components[min_labels < components],
                "b": min_labels[min_labels < components],
            }

    member_lists = tiles.groupBy("tile").agg(
        F.collect_list(F.struct("component", "text")).alias("members")
    )
    return map_batches(member_lists.select("members"), compare_tiles, "a long, b long")


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    return pa.RecordBatch.from_struct_array(lists.flatten()), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return binary_to_records(sketches, TOKEN_DTYPE)[0].reshape(-1, SKETCH_SIZE)

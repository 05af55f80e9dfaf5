"""Near-duplicate document detection with bottom-k MinHash.

1. Hash each document's shingles with a single hash function and keep the k smallest values as its sketch. Documents
   with identical shingle sets collapse into one node.
2. Build an inverted index of sketch values to find overlapping sketches. Prefix filtering indexes a node under only
   enough of its rarest values to reach every sketch with sufficient overlap, so boilerplate yields no candidates.
3. Merge posting lists with the same minimum node into a bucket, so a group of duplicates is shuffled once rather
   than once per value.
4. Within each block, estimate pairwise similarity from the union of two sketches and verify the candidate pairs on
   their full shingle sets. Each task emits only a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelrank.llm.batches import (
    TokenizedTexts,
    distinct,
    to_numpy_mask,
    offsets,
    to_list_array,
    from_list_array,
)
from reelrank.llm.components import (
    connected_components,
    materialize_with_hot_keys,
    local_connected_components,
    build_pending_tiles,
    with_component_totals,
)
from reelrank.llm.frames import pack_rows, row_hash, unpack_rows, with_batch_results
from reelrank.operators.sizing import MeasuredTable, measure
from reelrank.operators.skew import lookup_join
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import ScratchWorkspace

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_HASH = np.iinfo(np.int64).max
_SHINGLES_PER_WEIGHT_UNIT = 2048
_VALUES_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHashParams:
    """Parameters for near-duplicate detection.

    Two documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`
    percent. The estimate from sketches of `sketch_size` values may be up to `tolerance` standard deviations below
    that threshold. With the defaults, fewer than one in a million pairs exactly at the threshold are missed. Each
    task compares blocks of about `block_documents` documents, or fewer if the documents are long.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    tolerance: float = 5.5
    block_documents: int = 512

    def __post_init__(self) -> None:
        require_between("percent", self.percent, 1, 100)
        for name in ("shingle_words", "sketch_size", "block_documents"):
            require_at_least(name, getattr(self, name), 1)

    def least_overlap(self, sample_size: int | np.ndarray) -> float | np.ndarray:
        """Return the minimum overlap a pair needs among the `sample_size` smallest values of its union."""
        threshold = self.percent / 100
        return threshold * sample_size - self.tolerance * np.sqrt(
            threshold * (1 - threshold) * sample_size
        )


def find_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle yields one shingle; a null
    or blank text yields none and never matches. Shingles and full shingle sets are compared as 64-bit hashes.
    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.
    Null ids sort last, and duplicate rows get the same result.
    """
    return _groups(docs, params).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Return the rows `find_near_duplicates` keeps: exactly one per component, even with duplicate ids or rows."""
    canonical_keys = _groups(docs, params).filter("doc_key = keeper").select("doc_key")
    deduplicated = pack_rows(docs, doc_key=row_hash("doc_id", "text")).dropDuplicates(
        ["doc_key"]
    )
    return unpack_rows(deduplicated.join(canonical_keys, "doc_key", "left_semi"))


def _groups(docs: DataFrame, params: MinHashParams) -> DataFrame:
    texts = docs.select("doc_id", row_hash("doc_id", "text").alias("doc_key"), "text")
    with ScratchWorkspace(docs.sparkSession, "minhash") as workspace:
        schema = "node bigint, n_shingles bigint, sketch array<bigint>"
        sketches = measure(
            with_batch_results(
                texts, "text", partial(_compute_sketches, params), schema
            ).drop("text"),
            workspace.store,
        )
        members = workspace.store(_build_buckets(sketches.frame, params, workspace))
        components = _find_components(
            members,
            _load_shingle_sets(texts, sketches.frame, members, params, workspace),
            params,
            workspace,
        )
        first_doc_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, doc_key))"
        return workspace.result(
            with_component_totals(
                sketches, components, workspace, first=first_doc_sql
            ).selectExpr(
                "doc_id",
                "doc_key",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(first.doc_key, doc_key) AS keeper",
            )
        )


def _build_buckets(
    sketches: DataFrame, params: MinHashParams, workspace: ScratchWorkspace
) -> DataFrame:
    """Return (bucket, node, weight) rows such that any two nodes with sufficient sketch overlap share a bucket.

    Uses prefix filtering: if two sketches share m values, the rarest of those is not among the m - 1 most frequent
    values of either sketch.
    """
    nodes = sketches.filter("node IS NOT NULL").dropDuplicates(["node"])
    postings = nodes.selectExpr("node", "n_shingles", "explode(sketch) AS value")
    value_stats = postings.groupBy("value").agg(
        expr("count(1) AS count"), expr("min(node) AS bucket")
    )
    shared_values, hot_keys = materialize_with_hot_keys(
        value_stats.filter("count > 1"), "value", workspace
    )
    min_sketch_overlap = max(1, math.ceil(params.least_overlap(params.sketch_size)))
    min_overlap_sql = (
        f"int(least({min_sketch_overlap}, ceil(n_shingles * {params.percent} / 100)))"
    )
    return (
        lookup_join(postings, shared_values, "value", skew_from=hot_keys)
        .groupBy("node", "n_shingles")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, value, bucket))).bucket AS buckets"
            )
        )
        .selectExpr(
            f"explode(array_distinct(slice(buckets, 1, greatest(0, size(buckets) - {min_overlap_sql} + 1)))) AS bucket",
            "node",
            f"ceil(n_shingles / {_SHINGLES_PER_WEIGHT_UNIT}) AS weight",
        )
    )


def _load_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    params: MinHashParams,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return the full `shingles` set for each `node` in `members`.

    Few documents need their full set, so it is recomputed from the text.
    """
    representatives = (
        sketches.groupBy("node")
        .agg(F.min("doc_key").alias("doc_key"))
        .join(members, "node", "left_semi")
    )
    candidate_keys = measure(representatives.select("doc_key"), workspace.store)
    candidate_texts = texts.dropDuplicates(["doc_key"]).join(
        candidate_keys.for_join, "doc_key", "left_semi"
    )

    def shingle_batch(batch: pa.Array) -> dict:
        shingle_sets = _compute_shingle_sets(batch, params.shingle_words)
        return {
            "node": _compute_node_ids(shingle_sets),
            "shingles": to_list_array(shingle_sets),
        }

    shingled = with_batch_results(
        candidate_texts, "text", shingle_batch, "node bigint, shingles array<bigint>"
    )
    return workspace.store(shingled.select("node", "shingles"))


def _find_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    params: MinHashParams,
    workspace: ScratchWorkspace,
) -> MeasuredTable:
    """Return the connected components formed by the matching pairs within buckets.

    A bucket too large for one block is hash-partitioned into blocks twice, with different salts, which is enough to
    connect a group of duplicates. Nodes that remain disconnected are then compared with the whole bucket.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        grouped_tiles = (
            tiles.select("tile", "node", "probe")
            .join(shingle_sets, "node")
            .groupBy("tile")
        )
        return grouped_tiles.applyInArrow(
            lambda tile: _build_spanning_forest(params, tile),
            "node bigint, component bigint",
        )

    num_blocks = expr(f"ceil(sum(weight) / {params.block_documents}) AS blocks")
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(expr("count(1) AS count"), num_blocks)
        .filter("count > 1")
    )
    bucket_sizes, hot_keys = materialize_with_hot_keys(
        bucket_sizes, "bucket", workspace, divided="count_if(blocks > 1)"
    )
    members = lookup_join(members, bucket_sizes, "bucket", skew_from=hot_keys)
    initial_tiles = members.selectExpr(
        "*", "explode(if(blocks = 1, array(1), array(1, 2))) AS deal"
    ).selectExpr(
        "xxhash64(bucket, deal, pmod(xxhash64(node, bucket, deal), blocks)) AS tile",
        "node",
        "true AS probe",
    )
    components = connected_components(find_edges(initial_tiles), workspace)
    if not bucket_sizes.totals["divided"]:
        return components
    pending_tiles = build_pending_tiles(
        members.filter("blocks > 1"),
        hot_keys,
        components,
        params.block_documents,
        workspace,
    )
    if pending_tiles is None:
        return components
    probe_side, build_side = pending_tiles
    tiles = probe_side.withColumn("probe", lit(True)).unionByName(
        build_side.withColumn("probe", lit(False))
    )
    return connected_components(find_edges(tiles).union(components.frame), workspace)


def _compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = TokenizedTexts.lower_case(texts)
    starts = offsets(words.lengths + shingle_size)
    # Zero-pad each text so that shingles never span two texts and a short text still yields a full shingle.
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.owners()] = words.hashes()
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = (shingles ^ (shingles >> 32)) * _SHINGLE_BASE + padded[
            shift : shift + starts[-1]
        ]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    return [
        distinct(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    ]


def _compute_node_ids(shingle_sets: list[np.ndarray]) -> list[int | None]:
    return [int(shingles.sum()) if len(shingles) else None for shingles in shingle_sets]


def _compute_sketches(params: MinHashParams, texts: pa.Array) -> dict:
    shingle_sets = _compute_shingle_sets(texts, params.shingle_words)
    sketches = to_list_array(
        [shingles[: params.sketch_size] for shingles in shingle_sets]
    )
    return {
        "node": _compute_node_ids(shingle_sets),
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "sketch": sketches,
    }


def _build_spanning_forest(params: MinHashParams, tile: pa.Table) -> pa.Table:
    """Compare a tile's probe rows with all its rows and map each node to the smallest node in its component."""
    nodes = tile["node"].to_numpy()
    probes = np.flatnonzero(to_numpy_mask(tile["probe"]))
    shingle_sets = from_list_array(tile["shingles"])
    is_match = _candidate_pair_mask(params, shingle_sets, probes) & (
        nodes[probes, None] != nodes
    )
    if is_match.any():
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlaps = _count_overlaps(shingle_sets, probes)
        is_match &= 100 * overlaps >= params.percent * (
            sizes[probes, None] + sizes - overlaps
        )
    probe_idx, match_idx = np.nonzero(is_match)
    component_ids = local_connected_components(nodes, probes[probe_idx], match_idx)
    return pa.table({"node": nodes, "component": component_ids}).filter(
        component_ids != nodes
    )


def _candidate_pair_mask(
    params: MinHashParams, shingle_sets: list[np.ndarray], probes: np.ndarray
) -> np.ndarray:
    """Return a mask of the (probe, row) pairs whose estimated similarity meets the threshold within tolerance.

    Up to the smaller of their cutoffs, two sketches together contain every value of the union, so those values are
    a uniform sample of it.
    """
    sketches = [shingles[: params.sketch_size] for shingles in shingle_sets]
    cutoffs = np.array(
        [
            sketch[-1] if len(sketch) == params.sketch_size else _MAX_HASH
            for sketch in sketches
        ]
    )
    counts_to_cutoff = np.array(
        [np.searchsorted(sketch, cutoffs, side="right") for sketch in sketches]
    )
    overlaps = _count_overlaps(sketches, probes)
    return (overlaps > 0) & (
        overlaps
        >= params.least_overlap(
            counts_to_cutoff[probes] + counts_to_cutoff.T[probes] - overlaps
        )
    )


def _count_overlaps(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Count the values each probe shares with every other set, using the posting lists of the shared values."""
    values, set_ids = np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(values) for values in sets]
    )
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    set_ids = set_ids[order][equals_prev | equals_next]
    list_ids = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    for batch_start in range(0, list_ids.max(initial=-1) + 1, _VALUES_PER_BATCH):
        batch = slice(
            *np.searchsorted(list_ids, [batch_start, batch_start + _VALUES_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), list_ids[batch][-1] - batch_start + 1), np.float32
        )
        incidence[set_ids[batch], list_ids[batch] - batch_start] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int64)
    return overlaps

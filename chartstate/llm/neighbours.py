"""Approximate nearest neighbour search with NN-descent.

Each vector keeps a list of its nearest known neighbours. Lists are seeded from random projections
and refined by rounds of local joins, which compare each vector's neighbours with one another (Dong,
Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures",
2011). A *link* is an edge that meets the similarity threshold. A list containing only links is
saturated, and expands to hold any further links. After each round, recall is measured against a
brute-force search for a sample of the vectors.

A *point* has a ``node`` ID, a ``space`` (the blocking key: points are only compared within a
space), a ``vector`` and an angular ``radius`` that bounds the vectors it represents.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_compact,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from chartstate.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    find_run_starts,
)
from chartstate.operators.ranking import top_n_per_group
from chartstate.operators.skew import lookup_join
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize

log = logging.getLogger(__name__)

# Maximum number of vectors on either side of a matrix product.
TILE = 256
_POINT_COLUMNS = ("node", "space", "vector", "radius")
_NO_FLOOR = np.array([-np.inf])
_LINKS_ONLY = np.array([np.inf])
_EDGE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    Neighbour lists start with ``neighbours`` entries. Seeding sorts the vectors by ``projections``
    random projection codes, and is repeated whenever the previous round's recall, measured on
    ``audit_size`` vectors, is below ``min_recall``. The search converges when recall reaches
    ``min_recall`` and a round's relative increase in links is at most ``tolerance``. Otherwise it
    stops with a warning after ``max_rounds``.
    """

    threshold: float
    neighbours: int = 8
    projections: int = 12
    audit_size: int = 2_000
    min_recall: float = 0.98
    tolerance: float = 0.002
    max_rounds: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.neighbours < TILE
            or self.max_rounds < 1
        ):
            raise ValueError(
                f"Expected 0 < threshold <= 1, 0 < neighbours < {TILE} and a round"
            )


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length in double precision, rescaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _cosine_upper_bounds(
    cosines: np.ndarray, radii: np.ndarray, other_radii: np.ndarray
) -> np.ndarray:
    """Return the cosine of each pair's angular gap: the angle between them minus both radii.

    For overlapping points, return 1 plus the overlap angle.
    """
    if not (radii.any() or other_radii.any()):
        return cosines
    radius_sums = radii[:, None] + other_radii
    gaps = np.arccos(cosines.clip(-1, 1)) - radius_sums
    return np.select([radius_sums == 0, gaps < 0], [cosines, 1 - gaps], np.cos(gaps))


def cosine_to_angular_gap(cosine: Column) -> Column:
    """Convert an edge's ``cosine`` to the angular gap between its two points' boundaries."""
    return when(cosine > 1, 1 - cosine).otherwise(acos(cosine))


def random_projection_codes(
    vector: Column | str, num_codes: int, seed: list[int]
) -> Column:
    """Hash a vector to ``num_codes`` 64-bit codes, each bit the sign of a random projection."""

    @arrow_udf("array<long>")
    def compute_codes(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), num_codes), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            planes = np.random.default_rng(seed).standard_normal((dim, num_codes * 64))
            signs = (
                l2_normalise_rows(list_array_to_matrix(vectors.take(rows))) @ planes > 0
            )
            codes[rows] = np.packbits(signs, axis=1).view(">i8")
        return matrix_to_list_array(codes)

    return compute_codes(vector)


def _iter_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (space, nodes, unit vectors, radii) for tiles of up to ``TILE`` points in one space."""
    spaces, nodes, radii = (
        batch[name].to_numpy() for name in ("space", "node", "radius")
    )
    order = np.argsort(spaces, kind="stable")
    for space_rows in np.split(order, find_run_starts(spaces[order]))[1:]:
        for rows in np.split(space_rows, range(TILE, len(space_rows), TILE)):
            unit_vectors = l2_normalise_rows(
                list_array_to_matrix(batch["vector"].take(rows))
            )
            yield spaces[rows[0]], nodes[rows], unit_vectors, radii[rows]


def _build_edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*parts))), ["node", "neighbour", "cosine"]
    )


def _select_candidate_edges(
    nodes: np.ndarray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    cutoffs: np.ndarray,
    config: SearchConfig,
) -> tuple[np.ndarray, ...]:
    """Select all of each node's links, plus its top-k edges above its similarity cutoff."""
    cosines = np.where(nodes[:, None] == candidates, -np.inf, cosines)
    if len(candidates) > config.neighbours:
        kth = len(candidates) - config.neighbours - 1
        cutoffs = np.maximum(cutoffs, np.partition(cosines, kth, axis=1)[:, kth])
    rows, columns = np.nonzero(
        (cosines >= config.threshold) | (cosines > cutoffs[:, None])
    )
    return nodes[rows], candidates[columns], cosines[rows, columns]


def _generate_seed_edges(
    points: DataFrame, config: SearchConfig, round_number: int
) -> DataFrame:
    """Generate candidate edges by sorting on random projection codes and comparing within tiles.

    Unlike hash bucketing, sorting gives evenly sized tiles even when the data is skewed.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, unit_vectors, radii in chain.from_iterable(
            map(_iter_tiles, batches)
        ):
            cosines = _cosine_upper_bounds(unit_vectors @ unit_vectors.T, radii, radii)
            yield _build_edge_batch(
                [_select_candidate_edges(nodes, nodes, cosines, _NO_FLOOR, config)]
            )

    codes = random_projection_codes(
        "vector", config.projections, [config.seed, round_number]
    )
    return (
        points.select(
            *_POINT_COLUMNS, posexplode_outer(codes).alias("projection", "code")
        )
        .withColumn("space", xxhash64("space", "projection"))
        .orderBy("space", "code", xxhash64("node", "space"))
        .select(*_POINT_COLUMNS)
        .mapInArrow(compare_tiles, _EDGE_SCHEMA)
    )


def _assign_local_join_tiles(
    graph: DataFrame, config: SearchConfig, round_number: int
) -> DataFrame:
    """Assign each ``node`` to local join groups, keyed by ``host``.

    ``tile`` is the node's tile index within the group, and ``tiles`` is the group's tile count.
    Each group contains the host, its nearest neighbours and its nearest reverse neighbours.
    Expanded lists overlap heavily, so only a sample is joined in full: each saturated node selects
    the linked neighbour with the lowest hash, so nodes in a dense cluster tend to pick the same one.
    """
    nearest = graph.filter(col("place") <= config.neighbours)
    reverse_nearest = top_n_per_group(
        nearest, ["neighbour"], [desc("cosine"), "node"], config.neighbours
    )
    sample_hash = xxhash64("neighbour", lit(config.seed), lit(round_number))
    expanded = graph.filter(col("entries") > config.neighbours)
    sampled_hosts = expanded.groupBy("node").agg(
        min_by("neighbour", sample_hash).alias("pick")
    )
    full_groups = expanded.join(
        sampled_hosts.select(col("pick").alias("node")).distinct(), "node", "semi"
    )

    members = array_compact(array("neighbour", when(col("place") == 1, col("node"))))
    top_k_groups = nearest.select("node", explode(members)).union(
        reverse_nearest.select("neighbour", "node")
    )
    tile = floor((col("place") - 1) / TILE)
    return (
        full_groups.select("node", "neighbour", tile, ceil(col("entries") / TILE))
        .union(top_k_groups.withColumns({"tile": lit(0), "tiles": lit(1)}))
        .toDF("host", "node", "tile", "tiles")
    )


def _local_join(
    points: DataFrame, graph: DataFrame, config: SearchConfig, round_number: int
) -> DataFrame:
    """Generate candidate edges by comparing the nodes in each group, one tile pair at a time."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *scalar_columns, vectors = batch["guests"].values.flatten()
            nodes, cutoffs, radii, tiles = (
                column.to_numpy() for column in scalar_columns
            )
            values = vectors.values.to_numpy()
            offsets = vectors.offsets.to_numpy()
            group_offsets = batch["guests"].offsets.to_pylist()
            parts = []
            for start, end in zip(group_offsets, group_offsets[1:]):
                ids, unique_idx = np.unique(nodes[start:end], return_index=True)
                matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
                unit_vectors = l2_normalise_rows(matrix[unique_idx])
                rows = start + unique_idx
                group_radii, tile_ids = radii[rows], tiles[rows]
                cosines = _cosine_upper_bounds(
                    unit_vectors @ unit_vectors.T, group_radii, group_radii
                )
                if tile_ids.min() != tile_ids.max():
                    cosines[tile_ids[:, None] == tile_ids] = -np.inf
                parts.append(
                    _select_candidate_edges(ids, ids, cosines, cutoffs[rows], config)
                )
            yield _build_edge_batch(parts)

    cutoffs = graph.filter(col("place") == config.neighbours).select("node", "cosine")
    node_attributes = points.join(cutoffs, "node", "left").select(
        "node", coalesce("cosine", lit(-np.inf)).alias("floor"), "radius", "vector"
    )
    neighbour_keys = graph.select(col("neighbour").alias("node"))
    return (
        lookup_join(
            _assign_local_join_tiles(graph, config, round_number),
            node_attributes,
            ["node"],
            keys_like=neighbour_keys,
        )
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .repartition("host", "low", "high")
        .groupBy("host", "low", "high")
        .agg(
            collect_list(struct("node", "floor", "radius", "tile", "vector")).alias(
                "guests"
            )
        )
        .select("guests")
        .mapInArrow(compare_members, _EDGE_SCHEMA)
    )


def _build_neighbour_lists(
    edges: DataFrame, config: SearchConfig, scratch: Location
) -> tuple[DataFrame, int]:
    """Deduplicate and rank each node's edges, returning the neighbour lists and the link count.

    ``place`` is an edge's rank and ``entries`` is the list's capacity: ``config.neighbours``, unless
    the list is saturated and holds all its links.
    """
    is_link = col("cosine") >= config.threshold
    window = Window.partitionBy("node")
    observation = Observation()
    neighbour_lists = (
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn(
            "place", row_number().over(window.orderBy(desc("cosine"), "neighbour"))
        )
        .withColumn(
            "entries", greatest(count_if(is_link).over(window), lit(config.neighbours))
        )
        .filter(col("place") <= col("entries"))
        .observe(observation, count(when(is_link, 1)).alias("links"))
    )
    return materialize(neighbour_lists, scratch), observation.get["links"]


def _compute_ground_truth_links(points: DataFrame, config: SearchConfig) -> DataFrame:
    """Find all links by brute force for the ``audit_size`` nodes with the lowest hashes."""
    sample = points.orderBy(xxhash64("node", lit(config.seed))).limit(config.audit_size)
    query_tiles = defaultdict(list)
    for batch in sample.select(*_POINT_COLUMNS).toArrow().to_batches():
        for space, *tile in _iter_tiles(batch):
            query_tiles[space].append(tile)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, candidates, unit_vectors, radii in chain.from_iterable(
            map(_iter_tiles, batches)
        ):
            for nodes, query_vectors, query_radii in query_tiles.get(space, []):
                cosines = _cosine_upper_bounds(
                    query_vectors @ unit_vectors.T, query_radii, radii
                )
                yield _build_edge_batch(
                    [
                        _select_candidate_edges(
                            nodes, candidates, cosines, _LINKS_ONLY, config
                        )
                    ]
                )

    return (
        points.select(*_POINT_COLUMNS)
        .mapInArrow(compare_all, _EDGE_SCHEMA)
        .drop("cosine")
    )


def _compute_recall(ground_truth: DataFrame, links: DataFrame) -> float:
    """Return the mean per-node recall, so that large clusters do not mask missed pairs."""
    joined = ground_truth.join(links, ["node", "neighbour"], "left")
    node_recalls = joined.groupBy("node").agg(
        (count("cosine") / count("*")).alias("share")
    )
    return node_recalls.agg(coalesce(avg("share"), lit(1.0))).first()[0]


def run_nn_descent(
    points: DataFrame, config: SearchConfig, scratch: Location
) -> tuple[DataFrame, float]:
    """Return the links found (``node``, ``neighbour``, ``cosine``) and the estimated recall."""
    ground_truth = materialize(_compute_ground_truth_links(points, config), scratch)
    graph, link_count = _build_neighbour_lists(
        _generate_seed_edges(points, config, 0), config, scratch
    )
    recall = 1.0
    for round_number in range(1, config.max_rounds + 1):
        edges = graph.drop("place", "entries").union(
            _local_join(points, graph, config, round_number)
        )
        if recall < config.min_recall:
            edges = edges.union(_generate_seed_edges(points, config, round_number))
        prev_count = link_count
        graph, link_count = _build_neighbour_lists(edges, config, scratch)
        links = graph.filter(col("cosine") >= config.threshold).drop("place", "entries")
        recall = _compute_recall(ground_truth, links)
        log.info(
            "Round %d: %d links, audited recall %.4f",
            round_number,
            link_count // 2,
            recall,
        )
        if (
            recall >= config.min_recall
            and link_count - prev_count <= config.tolerance * prev_count
        ):
            break
    else:
        log.warning(
            "The neighbour search did not settle; its audited recall is %.4f", recall
        )
    return links, recall

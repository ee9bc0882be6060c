"""Find near-duplicate embeddings with NN-descent and group them into connected components.

A dense cluster of near duplicates would saturate the neighbour lists of all its members. To avoid
this, identical vectors are deduplicated, and vectors within half the threshold angle of their
cluster's centroid are searched as a single *ball*. By the triangle inequality all members of a ball
are linked, so their links are counted without being enumerated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from chartstate.functions.reshaping import let
from chartstate.llm import neighbours
from chartstate.llm.batches import list_array_to_matrix, limit_arrow_batch_size
from chartstate.llm.classes import find_component_min_ids
from chartstate.llm.neighbours import (
    SearchConfig,
    run_nn_descent,
    cosine_to_angular_gap,
    random_projection_codes,
    l2_normalise_rows,
)
from chartstate.operators.skew import KeySalter
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize, scratch_folder

# Number of random-projection sign bits that define an LSH cell, used to find dense clusters.
CELL_BITS = 20
# Angular tolerance added to each radius; larger than any rounding error in the angle.
ROUNDING = 1e-6


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``find_near_duplicates``.

    Attributes:
        classes: Each row's ``vec_id``, ``n_links`` (number of direct links), ``component_id``
            (minimum id in its connected component), ``kept`` (whether that id is its own) and
            ``representative`` (minimum id in its ball or among its exact duplicates).
        links: The linked pairs of representatives, as ``source`` and ``target``.
        recall: The recall measured by the last audit.
    """

    classes: DataFrame
    links: DataFrame
    recall: float


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < np.inf))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector_col: str) -> Column:
    """Normalise a vector to unit length, rescaling first so that squaring cannot overflow."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: transform(values, lambda x: try_divide(x, d)))

    values = col(vector_col).cast("array<double>")
    scaled = divide_elements(values, greatest(array_max(values), -array_min(values)))
    return let(scaled, lambda v: divide_elements(v, sqrt(_dot(v, v))))


def _find_ball_members(
    candidates: DataFrame, cell_salter: KeySalter, threshold: float
) -> DataFrame:
    """Return each ``node`` whose ``angle`` to its cell's centroid is at most half the threshold angle."""
    centroid = sort_array(collect_list(struct("axis", "part")))["part"]
    centroids = (
        candidates.select(
            "cell", posexplode(_l2_normalise("vector")).alias("axis", "part")
        )
        .groupBy("cell", "axis")
        .agg(avg("part").alias("part"))
        .groupBy("cell")
        .agg(centroid.cast(candidates.schema["vector"].dataType).alias("centre"))
    )
    cosine = _dot(_l2_normalise("vector"), _l2_normalise("centre"))
    angle = let(
        cosine, lambda value: acos(when(value > 1, 1).otherwise(value)) + ROUNDING
    )
    with_angles = cell_salter.look_up(candidates, centroids).withColumn("angle", angle)
    return with_angles.filter(col("angle") <= math.acos(threshold) / 2)


def _build_search_points(
    vectors: DataFrame, config: SearchConfig, scratch: Location
) -> tuple[DataFrame, DataFrame]:
    """Return the search points (balls and singletons) and each vector's assigned ``point``."""
    dense_cells = (
        vectors.groupBy("cell").count().filter(col("count") > config.neighbours)
    )
    dense_cells = materialize(dense_cells, scratch)
    cell_salter = KeySalter.from_sizes(dense_cells, "cell", "count", vectors.count())
    candidates = cell_salter.look_up(vectors, dense_cells, "semi")
    ball_members = materialize(
        _find_ball_members(candidates, cell_salter, config.threshold), scratch
    )
    balls = ball_members.groupBy("cell", "space").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.max("angle").alias("radius"),
        first("centre").alias("vector"),
        ceil(count("*") / neighbours.TILE).alias("tiles"),
    )
    singleton_defaults = {"radius": lit(0.0), "tiles": lit(1)}
    singletons = vectors.join(ball_members, "node", "anti").withColumns(
        singleton_defaults
    )
    points = materialize(balls.union(singletons.select(*balls.columns)), scratch)

    ball_points = points.filter(col("radius") > 0).select(
        "cell", col("node").alias("point"), "tiles"
    )
    tile = pmod(F.hash("node"), "tiles").alias("tile")
    assignments = cell_salter.look_up(ball_members.select("cell", "node"), ball_points)
    members = vectors.join(assignments.select("node", "point", tile), "node", "left")
    return points, materialize(
        members.withColumn("point", coalesce("point", "node")), scratch
    )


def _count_member_links(
    uncertain_edges: DataFrame,
    members: DataFrame,
    point_salter: KeySalter,
    threshold: float,
) -> DataFrame:
    """Count the links from each ``node`` in ``source`` to members of ``target``, as ``others``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for source_tile, target_tile in zip(batch["own"], batch["other"]):
                left, right = (
                    l2_normalise_rows(list_array_to_matrix(tile.values.field("vector")))
                    for tile in (source_tile, target_tile)
                )
                copies = target_tile.values.field("copies").to_numpy()
                counts.append((left @ right.T >= threshold) @ copies)
            endpoints = batch.select(["source", "target"]).take(
                batch["own"].value_parent_indices()
            )
            nodes = endpoints.append_column(
                "node", batch["own"].flatten().field("node")
            )
            yield nodes.append_column("others", pa.array(np.concatenate(counts)))

    points_to_verify = uncertain_edges.select(
        explode(array("source", "target")).alias("point")
    ).distinct()
    tiles = point_salter.look_up(members, points_to_verify, "semi").groupBy(
        "point", "tile"
    )
    tiles = tiles.agg(collect_list(struct("node", "copies", "vector"))).drop("tile")
    source_tiles = point_salter.look_up(
        tiles.toDF("point", "own"), uncertain_edges.toDF("point", "target")
    )
    return (
        point_salter.look_up(
            source_tiles.toDF("source", "own", "point"), tiles.toDF("point", "other")
        )
        .withColumnRenamed("point", "target")
        .mapInArrow(compare_tiles, "source long, target long, node long, others long")
        .filter(col("others") > 0)
    )


def _flag_certain_edges(
    edges: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Return each edge's ``source``, ``target``, target size (``others``) and ``certain`` flag.

    An edge is certain if even the farthest possible members of its two points meet the threshold.
    """
    sizes = points.select("node", "radius", "copies")
    radius_sum = col("radius") + col("other_radius")
    is_certain = (radius_sum == 0) | (
        cosine_to_angular_gap(col("cosine")) + 2 * radius_sum <= math.acos(threshold)
    )
    return (
        edges.join(sizes, "node")
        .join(sizes.toDF("neighbour", "other_radius", "others"), "neighbour")
        .select("node", "neighbour", "others", is_certain)
        .toDF("source", "target", "others", "certain")
    )


def _resolve_links(
    edges: DataFrame,
    points: DataFrame,
    members: DataFrame,
    threshold: float,
    scratch: Location,
) -> tuple[DataFrame, DataFrame]:
    """Return linked point pairs, and members with ``n_links`` and their component's ``smallest`` id.

    Members are compared pairwise, tile by tile, only for uncertain edges.
    """
    sizes = points.select(
        col("node").alias("point"), (col("copies") - 1).alias("fellows")
    )
    point_salter = KeySalter.from_sizes(
        sizes, "point", "fellows", _total_copies(points)
    )
    edges = materialize(_flag_certain_edges(edges, points, threshold), scratch)
    certain_edges = edges.filter("certain")
    uncertain_edges = edges.filter("NOT certain").select("source", "target")
    member_links = materialize(
        _count_member_links(uncertain_edges, members, point_salter, threshold), scratch
    )
    links = certain_edges.select("source", "target").union(
        member_links.select("source", "target").distinct()
    )
    links = materialize(links)

    point_stats = (
        sizes.union(certain_edges.select("source", "others"))
        .groupBy("point")
        .agg(F.sum("fellows").alias("shared"))
        .join(
            find_component_min_ids(links, scratch).toDF("point", "smallest"),
            "point",
            "left",
        )
    )
    member_stats = member_links.groupBy("node").agg(F.sum("others").alias("own"))
    enriched_members = point_salter.look_up(members, point_stats).join(
        member_stats, "node", "left"
    )
    return links, enriched_members.withColumn(
        "n_links", col("shared") + coalesce("own", lit(0))
    )


def _total_copies(df: DataFrame) -> int:
    return df.agg(F.sum("copies")).first()[0] or 0


def find_near_duplicates(
    embeddings: DataFrame, config: SearchConfig, within: Column | str | None = None
) -> NearDuplicates:
    """Link near-duplicate rows by cosine similarity, computed in double precision.

    The input needs an integer ``vec_id`` and an ``embedding``. Only vectors with the same dimension
    and the same ``within`` value are compared. A row has no links if that value is null, or if its
    vector is null, zero or has a null or non-finite element. Identical vectors always link.
    Duplicate rows count as one vector but are preserved in the output. Rows with a null id are
    dropped, and an id with conflicting rows uses the greatest (group, vector) pair.
    """
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    group = lit(0) if within is None else within
    content = struct("group", "vector")
    rows = (
        embeddings.select(col("vec_id").cast("long"), group, "embedding")
        .toDF("vec_id", "group", "vector")
        .filter(col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max(content).alias("content"), count("*").alias("repeats"))
    )
    group = col("content.group")
    vector = col("content.vector")
    is_valid = group.isNotNull() & _is_finite_nonzero(vector)
    space = xxhash64(group, size(vector))
    lsh_code = shiftright(
        random_projection_codes(vector, 1, [config.seed])[0], 64 - CELL_BITS
    )

    with scratch_folder(spark) as scratch:
        rows = materialize(rows, scratch)
        vectors = materialize(
            rows.filter(is_valid)
            .groupBy("content")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .withColumns({"space": space, "cell": xxhash64(space, lsh_code)}),
            scratch,
        )
        points, members = _build_search_points(
            vectors.withColumn("vector", vector), config, scratch
        )
        edges, recall = run_nn_descent(points, config, scratch)
        links, members = _resolve_links(
            edges, points, members, config.threshold, scratch
        )

        content_salter = KeySalter.from_sizes(
            vectors, "content", "copies", _total_copies(vectors)
        )
        labelled_rows = content_salter.look_up(rows.filter(is_valid), members)
        labelled_rows = labelled_rows.unionByName(
            rows.filter(~is_valid), allowMissingColumns=True
        )
        component_id = coalesce("smallest", "point", "vec_id")
        components = labelled_rows.withColumn(
            "repeats", explode(sequence(lit(1), "repeats"))
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
            coalesce("point", "vec_id").alias("representative"),
        )
        return NearDuplicates(materialize(components), links, recall)

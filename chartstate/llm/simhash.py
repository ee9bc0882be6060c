"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidate pairs.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 2,
one segment is identical and the next differs by at most two bits, so it shares a Golay key. Each
bucket key concatenates a segment with a Golay key of the next, giving 33-bit keys and about 16 keys
per fingerprint. At distance 3 or 4, two adjacent segments differ by at most two bits each, so Golay
keys are used for both.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    transform,
)

from chartstate.llm.batches import matrix_to_list_array, limit_arrow_batch_size
from chartstate.llm.classes import find_component_min_ids
from chartstate.llm.golay import bit_patterns, nearby_codewords
from chartstate.operators.skew import KeySalter
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize, scratch_folder

SEED = 42
# (bit offset, width) of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4
SHINGLE_BATCH_SIZE = 50_000


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash, setting each bit by strict majority of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_size, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        batch = words[start : start + SHINGLE_BATCH_SIZE + width - 1]
        shingles = map(b" ".join, zip(*(batch[offset:] for offset in range(width))))
        digests = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Return the 64-bit SimHash of all word shingles in the text, including repeated shingles.

    Only ASCII letters are lower-cased, and words are split on ASCII whitespace. A text with fewer
    than ``shingle_size`` words is a single shingle. Nulls and texts with no words hash to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        contents = pc.fill_null(texts, b"").to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_size) for text in contents], pa.int64()
        )

    return simhash(text.cast("binary"))


def bucket_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint; any two within ``max_distance`` bits share a key."""
    segments = [fingerprints >> start & (1 << width) - 1 for start, width in SEGMENTS]
    golay_keys = [nearby_codewords(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments]
        if max_distance < len(SEGMENTS)
        else golay_keys
    )
    keys = [
        table_id << 36 | prefix[:, :, None] << 12 | suffix[:, None, :]
        for table_id, (prefix, suffix) in enumerate(
            zip(prefixes, golay_keys[1:] + golay_keys[:1])
        )
    ]
    return np.hstack(keys).reshape(len(fingerprints), -1)


def _make_hamming_ball_expander(radius: int) -> Callable[[str], Column]:
    """Return a function that expands a fingerprint column to all values within ``radius`` bits."""
    masks = lit(bit_patterns(64, radius))
    return lambda column: transform(masks, lambda mask: mask.bitwiseXOR(col(column)))


def _link_small_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on the bucket key and return the pairs within ``max_distance`` bits."""
    left = members.toDF("key", "own", "source")
    right = members.toDF("key", "other", "target")
    distance = bit_count(col("own").bitwiseXOR(col("other")))
    pairs = left.join(right, "key").filter(col("source") < col("target"))
    return pairs.filter(distance <= max_distance).select("source", "target")


def _link_large_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges in linear time that give the same components as an all-pairs comparison.

    The Hamming balls of two fingerprints within ``max_distance`` overlap at some midpoint. Every
    fingerprint whose ball contains that midpoint is within ``max_distance`` of the one nearest to
    it, so each is linked to that one instead of pairwise. The number of fingerprints per midpoint
    is bounded by the size of the ball: 65 for a distance of two.
    """
    midpoints = _make_hamming_ball_expander((max_distance + 1) // 2)("fingerprint")
    distance = bit_count(col("midpoint").bitwiseXOR(col("fingerprint")))
    nearest = array_min("around")
    return (
        nodes.withColumn("midpoint", explode(midpoints))
        .groupBy("midpoint")
        .agg(collect_list(struct(distance.alias("way"), "node")).alias("around"))
        .filter((size("around") > 1) & (nearest["way"] <= max_distance // 2))
        .select(nearest["node"].alias("source"), explode("around.node").alias("target"))
    )


def _link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_threshold: int, scratch: Location
) -> DataFrame:
    """Build enough edges between distinct fingerprints' nodes to connect all near duplicates."""

    @arrow_udf("array<long>")
    def bucket_keys_udf(fingerprints: pa.Array) -> pa.Array:
        return matrix_to_list_array(bucket_keys(fingerprints.to_numpy(), max_distance))

    key = explode(array_distinct(bucket_keys_udf("fingerprint"))).alias("key")
    observation = Observation()
    keyed = nodes.select(key, "fingerprint", "node").observe(
        observation, count("*").alias("rows")
    )
    keyed = materialize(keyed, scratch)
    bucket_sizes = materialize(
        keyed.groupBy("key").count().filter(col("count") > 1), scratch
    )
    salter = KeySalter.from_sizes(bucket_sizes, "key", "count", observation.get["rows"])
    members = materialize(salter.look_up(keyed, bucket_sizes), scratch)

    is_small = col("count") <= bucket_threshold
    large_bucket_nodes = (
        members.filter(~is_small).select("fingerprint", "node").distinct()
    )
    small_bucket_edges = _link_small_buckets(
        members.filter(is_small).drop("count"), max_distance
    )
    return small_bucket_edges.union(
        _link_large_buckets(large_bucket_nodes, max_distance)
    )


def simhash_classes(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    bucket_threshold: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. Texts with no words are linked like any other.
    Duplicate rows are preserved, and rows with a null id are dropped.

    Fingerprints are deduplicated before the search. Buckets larger than ``bucket_threshold`` are
    linked through midpoints instead of compared pairwise, which gives the same components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_size < 1:
        raise ValueError(
            f"Expected a distance of 0 to {MAX_DISTANCE} bits and at least one word"
        )
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    text_fingerprint = fingerprint(col("text"), shingle_size).alias("fingerprint")
    fingerprints = materialize(
        documents.filter(col("doc_id").isNotNull()).select("doc_id", text_fingerprint)
    )
    with scratch_folder(spark) as scratch:
        observation = Observation()
        nodes = (
            fingerprints.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
            .observe(observation, F.sum("copies").alias("rows"))
        )
        nodes = materialize(nodes, scratch)
        min_ids = find_component_min_ids(
            _link_fingerprints(nodes, max_distance, bucket_threshold, scratch), scratch
        )
        component_id = coalesce("smallest", "node").alias("component_id")
        labelled_nodes = nodes.join(min_ids, "node", "left").select(
            "fingerprint", component_id, "copies"
        )
        components = materialize(labelled_nodes)
    salter = KeySalter.from_sizes(
        components, "fingerprint", "copies", observation.get["rows"] or 0
    )
    return salter.look_up(fingerprints, components).select(
        "doc_id", "fingerprint", "component_id"
    )

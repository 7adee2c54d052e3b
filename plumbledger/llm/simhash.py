"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

The difference in population count (popcount) is a lower bound on the Hamming distance between two
fingerprints, and the same holds for each segment of their 64 bits. Fingerprints with equal
popcounts are packed into tiles. Two tiles get an all-pairs comparison only if their total popcount
difference is within the radius. Larger corpora use more segments, which prunes more pairs without
changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds
from plumbledger.llm.batches import text_bytes, make_text_udf
from plumbledger.llm.words import split_words
from plumbledger.operators.components import (
    connected_components,
    label_components,
    local_connected_components,
)
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TILE_SIZE = 1024

# More segments mean more neighbouring popcounts, and a tile is replicated once per neighbour.
MAX_SEGMENTS = 16
MAX_NEIGHBOURS = 300


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with too few words forms a
    single shingle; null or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words), "long", 1 << 20
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `radius`. Null and
    blank texts are duplicates of each other. Duplicate rows are preserved in the output. Rows with
    a null id are grouped like any other; a group with only null ids has a null `component_id`.
    """
    grouped = _with_group(docs, "doc_id", shingle_words, radius, tile_size)
    component_ids = grouped.groupBy("group").agg(
        F.min("identity").alias("component_id")
    )
    labelled = lookup(grouped, component_ids, "group", row_id="identity")
    return labelled.select(
        F.col("identity").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    grouped = _with_group(docs, row_key, shingle_words, radius, TILE_SIZE)
    key_counts = grouped.groupBy("group", "identity").count()
    min_key = F.min(F.struct("identity", "count")).alias("first")
    keys_to_keep = materialize(
        key_counts.groupBy("group").agg(min_key).select("first.*"), "kept"
    )
    keyed_docs = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    semi_join = partial(
        lookup, keyed_docs, on="identity", how="left_semi", keys_from=grouped
    )
    deduped = semi_join(keys_to_keep.filter("count = 1"))
    dup_keys = keys_to_keep.filter("count > 1")
    if not dup_keys.isEmpty():
        deduped = deduped.union(
            semi_join(materialize(dup_keys)).dropDuplicates(["identity"])
        )
    return deduped.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same components as all pairs within `radius` bits."""
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    widths = _segment_widths(distinct.count(), radius, tile_size)
    base = widths[0] + 1
    tiles = materialize(
        distinct.withColumn("counts", _population_counts(widths, base))
        .orderBy("counts", "fingerprint")
        .mapInArrow(
            partial(_build_tiles, tile_size),
            "tile long, counts long, members array<long>",
        ),
        "tiles",
    )
    offsets = F.array(*map(F.lit, _neighbour_offsets(len(widths), radius, base)))
    probes = tiles.select("tile", "counts", F.explode(offsets).alias("step")).select(
        F.col("tile").alias("other"),
        "step",
        (F.col("counts") + F.col("step")).alias("counts"),
    )
    # Pair tiles by id first, so that a skewed popcount key spreads over as many tasks as tiles.
    pairs = probes.join(tiles.drop("members"), "counts").filter(
        "step > 0 OR other <= tile"
    )
    other_tiles = tiles.select(
        F.col("tile").alias("other"), F.col("members").alias("others")
    )
    joined = pairs.join(other_tiles, "other").join(tiles.drop("counts"), "tile")
    return joined.select("members", "others").mapInArrow(
        partial(_links, radius), "a long, b long"
    )


def _with_group(
    docs: DataFrame,
    row_key: Column | str,
    shingle_words: int,
    radius: int,
    tile_size: int,
) -> DataFrame:
    hashed = docs.select(row_key, simhash("text", shingle_words)).toDF(
        "identity", "fingerprint"
    )
    hashed = materialize(hashed, "simhashes")
    groups = connected_components(find_hamming_edges(hashed, radius, tile_size))
    return materialize(
        label_components(hashed, "fingerprint", groups, "group", "identity")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_bytes, byte_bounds = text_bytes(words.spelled)
    joined = np.insert(word_bytes, byte_bounds[1:], ord(" ")).tobytes()
    offsets = byte_bounds + np.arange(len(byte_bounds))

    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, shingle_words)
    shingle_counts = np.where(lengths > 0, lengths - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        joined.__getitem__, map(slice, offsets[first_words].tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )

    non_empty = np.flatnonzero(shingle_counts)
    starts = lengths_to_bounds(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts).view(np.int64)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _segment_widths(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return widths for the fewest segments whose expected popcount bucket fits in one tile."""
    for n_segments in range(1, MAX_SEGMENTS + 1):
        widths = [len(bits) for bits in np.array_split(range(64), n_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_prob <= tile_size:
            break
        if (
            len(_neighbour_offsets(n_segments + 1, radius, widths[0] + 1))
            > MAX_NEIGHBOURS
        ):
            break
    return widths


def _population_counts(widths: list[int], base: int) -> Column:
    """Pack the per-segment popcounts into one integer, as digits in the given base."""
    counts = F.lit(0).cast("long")
    for low, high in pairwise(lengths_to_bounds(np.array(widths)).tolist()):
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - high + low
        )
        counts = counts * base + F.bit_count(segment)
    return counts


def _neighbour_offsets(n_segments: int, radius: int, base: int) -> list[int]:
    """Return the packed popcount offsets reachable by flipping up to `radius` bits.

    Negative offsets are omitted because the other tile in the pair covers them.
    """
    deltas = [
        sign * base**segment for segment in range(n_segments) for sign in (-1, 0, 1)
    ]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _build_tiles(
    tile_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pairwise(run_bounds(batch["counts"].to_numpy()))
        starts = [start for low, high in runs for start in range(low, high, tile_size)]
        members = pa.ListArray.from_arrays(
            [*starts, batch.num_rows], batch["fingerprint"]
        )
        first_rows = batch.take(pa.array(starts, pa.int64()))
        yield pa.record_batch(
            {
                "tile": first_rows["fingerprint"],
                "counts": first_rows["counts"],
                "members": members,
            }
        )


def _links(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair and emit an edge linking each match to its local component's root."""
    for batch in batches:
        edges = [np.zeros((2, 0), np.uint64)]
        for tile_pair in zip(batch["members"], batch["others"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            if len(matches):
                endpoints = np.append(
                    left[matches // len(right)], right[matches % len(right)]
                )
                nodes, node_indices = np.unique(endpoints, return_inverse=True)
                roots = nodes[
                    local_connected_components(*np.split(node_indices, 2), len(nodes))
                ]
                edges.append(np.stack([roots, nodes])[:, roots != nodes])
        a, b = np.hstack(edges).astype(np.int64)
        yield pa.record_batch({"a": a, "b": b})

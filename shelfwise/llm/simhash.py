"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Random bit sampling can miss a close pair of fingerprints. A covering family has no false negatives:
for any `radius` differing bits, at least one of its masks clears them all.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.llm.arrays import label_components, runs
from shelfwise.llm.corpus import (
    DOC_KEY,
    pack_documents,
    spread,
    text_bytes,
    unpack_documents,
)
from shelfwise.llm.tiles import TILE_KEY, assign_blocks, replicate_to_tiles
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
PART_SIZE = 2048
COMPARISON_BATCH_SIZE = 2**16


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, part_size: int = PART_SIZE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row with its `DOC_KEY`, `doc_id`, `fingerprint` (a long), `component_id`
    (the group's minimum doc_id) and `kept` (true for the group's first document).

    Null and blank texts have fingerprint zero, so they are grouped together. A null doc_id sorts last
    and is the component id only if the group has no other doc_id. Duplicate rows get identical results,
    other columns are ignored, and empty input produces empty output.
    """
    fingerprint = simhash_fingerprint(text_bytes("doc.text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialise(
        pack_documents(spread(docs)).select(*DOC_KEY, "doc.doc_id", fingerprint)
    )
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )

    roots = connected_components(find_covering_links(distinct, radius, part_size)).toDF(
        "fingerprint", "root"
    )
    components = materialise(
        lookup_join(distinct, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = lookup_join(
        components.drop("first"),
        components.groupBy("root").agg(F.min("first").alias("head")),
        "root",
    )
    is_representative = (col("key_id") == col("head.key_id")) & (
        col("key_hash") == col("head.key_hash")
    )
    return lookup_join(fingerprints, representatives, "fingerprint").select(
        *DOC_KEY,
        "doc_id",
        "fingerprint",
        col("head.doc_id").alias("component_id"),
        is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group, with all its columns, even if that row is duplicated."""
    representative_keys = (
        group_by_simhash(docs, shingle_words, radius).filter("kept").select(*DOC_KEY)
    )
    return unpack_documents(
        pack_documents(docs)
        .dropDuplicates(DOC_KEY)
        .join(representative_keys.distinct(), list(DOC_KEY), "left_semi")
    )


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. Every occurrence of a shingle
    counts, and a text with fewer than `shingle_words` words is a single shingle.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text)


def build_covering_masks(radius: int) -> list[int]:
    """Build 2^(radius+1) - 1 masks, as signed longs, such that any `radius` bits are all cleared by some mask.

    Each bit is assigned a vector over GF(2) of length radius + 1, and the mask for a vector v keeps the
    bits whose vectors are not orthogonal to v. For any `radius` vectors, some non-zero v is orthogonal
    to all of them. Assigning the vectors round-robin lets every mask keep about half of the bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    mask_bits = (
        [
            (vectors[bit % len(vectors)] & v).bit_count() % 2
            for bit in range(FINGERPRINT_BITS)
        ]
        for v in vectors
    )
    return [_as_long(bits) for bits in mask_bits]


def find_covering_links(
    distinct_fingerprints: DataFrame, radius: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `radius`.

    Each fingerprint goes to one bucket per mask. Buckets larger than `part_size` are compared tile by
    tile, and each tile emits at most one edge per fingerprint rather than every matching pair.
    """
    masked = array(
        *(col("fingerprint").bitwiseAND(mask) for mask in build_covering_masks(radius))
    )
    entries = distinct_fingerprints.select(
        "fingerprint", posexplode(masked).alias("mask", "bucket")
    )
    tiles = replicate_to_tiles(
        assign_blocks(entries, ["bucket", "mask"], "fingerprint", part_size)
    )
    # Sort the members so that the edges are deterministic across task retries.
    members = sort_array(collect_list("fingerprint")).alias("members")
    tile_members = tiles.groupBy("bucket", "mask", *TILE_KEY).agg(members)
    return (
        tile_members.select("members")
        .mapInArrow(partial(_link_tiles, radius), "a long, b long")
        .distinct()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return _as_long(bit_counts > len(hashes) // 2)


def _as_long(bits) -> int:
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        for start, stop in runs(tiles.offsets.to_numpy()[1:] // COMPARISON_BATCH_SIZE):
            fingerprints = tiles[start:stop].flatten().to_numpy()
            roots = _link_fingerprints(
                fingerprints, tiles[start:stop].value_lengths().to_numpy(), radius
            )
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
            )


def _link_fingerprints(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return each fingerprint's component root, comparing pairs at increasing offsets in all tiles at once."""
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    roots = left = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_ends[left]]
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= radius
        ]
        if (roots[matches] != roots[matches + offset]).any():
            roots = label_components(
                len(fingerprints), roots[matches], roots[matches + offset]
            )[roots]
    return roots

"""MinHash near-deduplication with sequential Bayesian verification.

Documents whose signatures match in a band share an LSH bucket and become candidates. Candidate signatures are compared
batch by batch, pruning pairs that the posterior rules out, and the remaining pairs are verified on their full shingle
sets. A bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets have the same sketch and are deduplicated up front.
2. Each bucket member is compared with the bucket's pivot, its smallest doc_id. This connects a group of near
   duplicates with work linear in its size.
3. If a bucket still contains several components, the members outside the largest one are compared with the rest, in
   tiles of bounded size. Texts are only shuffled to the tiles for documents that pass the signature filter.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from benchlake.llm.components import connected_components
from benchlake.llm.corpus import map_texts
from benchlake.llm.minhash import HASH_TYPE, MinHash, CandidateVerifier
from benchlake.operators.joins import hot_key_join
from benchlake.session import release, stage

# Average capacity of one side of a tile.
TILE_SIGNATURES = 4096
TILE_SHINGLES = 250_000

_BUCKET_KEYS = ("band", "bucket")
_EDGE_SCHEMA = "high bigint, low bigint"


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select("doc_id", "text", xxhash64("text").alias("version"))
    sketches = map_texts(
        texts,
        minhash.sketch,
        "n_shingles bigint, digest binary, signature binary",
        ["doc_id", "version"],
    )
    canonical_sketch = min_by(struct("n_shingles", "digest", "signature"), "version")
    return (
        sketches.groupBy("doc_id")
        .agg(canonical_sketch.alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def _bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (band, bucket, doc_id, pivot) rows for the LSH buckets with more than one member."""
    width = minhash.band_hashes * HASH_TYPE.itemsize
    keys = array(
        *(
            xxhash64(substring("signature", band * width + 1, width))
            for band in range(minhash.bands)
        )
    )
    members = sketches.select(posexplode(keys).alias(*_BUCKET_KEYS), "doc_id")
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    return hot_key_join(
        members, buckets.where("size > 1").drop("size"), _BUCKET_KEYS, ["doc_id"]
    )


def _join_pair_column(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join `column` onto both sides of each pair. `high` is in at most one pair per band; `low` can be a hot key."""
    high_df, low_df = (
        candidates.select("doc_id", column).toDF(side, f"{side}_{column}")
        for side in ("high", "low")
    )
    return hot_key_join(
        pairs.join(high_df, "high"), low_df, ["low"], ["high"], sized_by=pairs
    )


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, verifier: CandidateVerifier
) -> DataFrame:
    pairs = members.selectExpr("doc_id AS high", "pivot AS low").distinct()
    likely_pairs = stage(
        _join_pair_column(pairs, candidates, "signature").mapInArrow(
            verifier.likely_pairs, _EDGE_SCHEMA
        )
    )
    return _join_pair_column(likely_pairs, candidates, "text").mapInArrow(
        verifier.linked_pairs, _EDGE_SCHEMA
    )


def _group_into_tiles(
    members: DataFrame, payload: DataFrame, weight: Column, capacity: int
) -> GroupedData:
    """Partition each multi-component bucket into a grid of tiles that covers every (probe, target) pair once.

    Each member is a target (`sought`) in one grid column. Members outside the largest component are also probes
    (`seeks`) in one grid row.
    """
    component_weights = members.groupBy(*_BUCKET_KEYS, "component_id").agg(
        F.sum(weight).alias("weight")
    )
    grids = component_weights.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("height"),
        ceil(F.sum("weight") / capacity).alias("width"),
    )
    target_x = "pmod(xxhash64(doc_id), width)"
    probe_y = "pmod(xxhash64(doc_id), height)"
    tile_coords = f"""inline(concat(
        transform(sequence(0, height - 1), y -> struct(y, {target_x} AS x)),
        transform(if(component_id = largest, array(), array_remove(sequence(0, width - 1), {target_x})),
                  x -> struct({probe_y} AS y, x))))"""
    roles = (
        f"x = {target_x} AS sought",
        f"y = {probe_y} AND component_id != largest AS seeks",
    )
    grid_members = hot_key_join(
        members, grids.where("height > 0"), _BUCKET_KEYS, ["doc_id"]
    )
    return (
        grid_members.join(payload, "doc_id")
        .selectExpr("*", tile_coords)
        .selectExpr("*", *roles)
        .groupBy(*_BUCKET_KEYS, "y", "x")
    )


def _find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    verifier: CandidateVerifier,
) -> DataFrame:
    labeled = members.join(components, "doc_id", "left").join(
        candidates.select("doc_id", "n_shingles"), "doc_id"
    )
    labeled = stage(
        labeled.selectExpr(
            *_BUCKET_KEYS,
            "doc_id",
            "nvl(component_id, doc_id) AS component_id",
            "n_shingles",
        )
    )
    signature_tiles = _group_into_tiles(
        labeled, candidates.select("doc_id", "signature"), lit(1), TILE_SIGNATURES
    )
    likely_members = stage(
        signature_tiles.applyInArrow(
            lambda tile: verifier.likely_members(tile), labeled.schema
        ).distinct()
    )
    text_tiles = _group_into_tiles(
        likely_members, candidates.drop("n_shingles"), col("n_shingles"), TILE_SHINGLES
    )
    return text_tiles.applyInArrow(lambda tile: verifier.bridges(tile), _EDGE_SCHEMA)


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group `docs` (doc_id, text) into connected components of near duplicates.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per doc_id with n_shingles, component_id
    (the smallest doc_id in the component) and `kept`, which is true only for that document.

    Null texts and texts without words have no shingles and match nothing. Rows that share a doc_id are deduplicated,
    keeping the text with the smallest hash. Rows with a null doc_id are dropped, other columns are ignored, and empty
    input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text").where(
        "doc_id IS NOT NULL"
    )
    verifier = CandidateVerifier(minhash)
    sketches = stage(_compute_sketches(docs, minhash))
    min_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    )
    unique_sketches = stage(
        sketches.where("n_shingles > 0").groupBy("digest").agg(*min_aggs)
    )
    members = stage(_bucket_members(unique_sketches, minhash))
    texts = docs.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).groupBy("doc_id")
    candidates = stage(
        texts.agg(expr("min_by(text, xxhash64(text)) AS text")).join(
            unique_sketches.drop("digest"), "doc_id"
        )
    )

    non_pivots = members.where("doc_id != pivot")
    components = connected_components(
        _find_pivot_edges(non_pivots, candidates, verifier)
    )
    merged = connected_components(
        _find_cross_component_edges(non_pivots, components, candidates, verifier)
    ).toDF("part", "whole")
    release(members, candidates)

    pivot_groups = unique_sketches.join(components, "doc_id", "left").selectExpr(
        "digest", "nvl(component_id, doc_id) AS part"
    )
    groups = hot_key_join(
        pivot_groups,
        merged,
        ["part"],
        ["digest"],
        "left",
        sized_by=components.toDF("doc_id", "part"),
    )
    grouped = hot_key_join(
        sketches.drop("signature"), groups, ["digest"], ["doc_id"], "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(whole, part, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )

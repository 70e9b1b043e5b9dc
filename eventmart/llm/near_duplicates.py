"""Near-duplicate document detection using circulant MinHash, LSH banding and exact verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
)

from eventmart.llm.documents import (
    ROW_KEY,
    identity,
    prefiltered_left_join,
    pack_rows,
    split_by_bloom_filter,
)
from eventmart.llm.minhash import CirculantMinHash
from eventmart.llm.verification import confirmed_components
from eventmart.operators.joins import join_group_aggregates, join_null_safe
from eventmart.runtime import materialize


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: CirculantMinHash | None = None,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Cluster rows whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether that is its own id), ``row_hash``, an arbitrary
    ``group`` id and the group size ``n_rows``. Each task compares about twice ``block_shingles``
    shingles at a time.

    Texts are never truncated. Texts that are null or have no words match nothing. Matching uses
    only the text, so duplicate rows are grouped together, but equal ids do not imply a match. Null
    ids are ignored when choosing the smallest; a group with only null ids has a null
    ``component_id`` and is kept.
    """
    minhash = minhash or CirculantMinHash()
    sketches = materialize(
        docs.select(*identity(), minhash.sketch().alias("sketch")).select(
            *ROW_KEY, "sketch.*", monotonically_increasing_id().alias("row")
        )
    )
    # Collapse identical shingle sets into one node, so exact duplicates add no downstream work.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    candidates = materialize(_shared_buckets(sketches, nodes))
    shingle_sets = materialize(
        _recompute_shingle_sets(docs, sketches, candidates, minhash)
    )
    components = confirmed_components(
        candidates, shingle_sets, min_percent, block_shingles
    )

    grouped = materialize(
        join_group_aggregates(
            sketches.drop("bands"), nodes.join(components, "node", "left"), "digest"
        ).select(
            *ROW_KEY, "n_shingles", coalesce("component", "node", "row").alias("group")
        )
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("n_rows")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return join_group_aggregates(grouped, group_stats, "group").select(
        "doc_id", "n_shingles", "component_id", is_kept, "row_hash", "group", "n_rows"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``group_near_duplicates``.

    Ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    grouped = group_near_duplicates(docs, **options).filter("n_rows > 1")
    canonical_hashes = (
        grouped.filter("kept").groupBy("group").agg(F.min("row_hash").alias("winner"))
    )
    is_canonical = col("kept") & (col("row_hash") == col("winner"))
    dedup_flags = (
        join_group_aggregates(grouped, canonical_hashes, "group")
        .groupBy(*ROW_KEY)
        .agg(bool_or(is_canonical).alias("wins"), count("*").alias("copies"))
    )
    flagged = prefiltered_left_join(
        pack_rows(docs), dedup_flags.filter("NOT wins OR copies > 1")
    )
    deduped = flagged.filter("wins").dropDuplicates(list(ROW_KEY))
    return flagged.filter("wins IS NULL").unionByName(deduped).select("row.*")


def _shared_buckets(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket size (``crowd``) for buckets with multiple nodes."""
    node_bands = sketches.select(col("row").alias("node"), "bands").join(
        nodes, "node", "semi"
    )
    node_buckets = node_bands.select("node", explode("bands").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    prefiltered, _ = split_by_bloom_filter(node_buckets, bucket_sizes, "bucket")
    return prefiltered.join(bucket_sizes, "bucket")


def _recompute_shingle_sets(
    docs: DataFrame,
    sketches: DataFrame,
    candidates: DataFrame,
    minhash: CirculantMinHash,
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing them for every row."""
    node_keys = sketches.select(*ROW_KEY, col("row").alias("node"))
    candidate_keys = materialize(
        node_keys.join(candidates.select("node").distinct(), "node")
    )
    prefiltered, _ = split_by_bloom_filter(
        docs.select(*identity(), "text"), candidate_keys, "row_hash"
    )
    return (
        join_null_safe(prefiltered, candidate_keys, ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
        .select("node", minhash.full_set().alias("shingles"))
    )

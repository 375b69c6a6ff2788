"""Exact and fuzzy line deduplication across a corpus, using only DataFrame operations."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    ltrim,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from telltale.llm.columns import (
    WHITESPACE,
    document_key,
    unique_column_name,
    index_range,
    let,
    null_to_empty,
    with_struct_fields,
    with_generated_column,
)
from telltale.llm.components import find_connected_components, with_component_root
from telltale.llm.key_filter import KeyBloomFilter
from telltale.llm.minhash import LineSimilarity
from telltale.llm.skew import SHARES, join_salted
from telltale.plans.scratch import Scratch, override_session_conf

# Lines per tile side when a large bucket is split into tiles for pairwise comparison.
TILE_LINES = 256
# A line is shingled once per batch of about this many candidates.
BATCH_PARTNERS = 32
# Bytes of text per signature task. The task count scales with the input size.
SIGNATURE_TASK_BYTES = 12 * 2**20
# Shuffle size of one bucket member, in bytes.
MEMBER_BYTES = 64
# Sampling one line in this many is enough to detect hot buckets.
CROWD_PROBE = 64
# Shingle aggregations probe their hash map once per character, so the fast hash map should fit a whole task.
# Use shuffled hash joins when the smaller side's measured size fits, and split skewed keys even if that adds a shuffle.
# The materialized tables are mostly hashes, which don't benefit from dictionary encoding.
SPARK_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "parquet.enable.dictionary": "false",
}


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    drop_remnants: bool = False,
) -> DataFrame:
    """Keep one line from each cluster of identical or similar lines, and remove the others from ``text``.

    Clusters are the connected components of the verified MinHash candidate pairs. The first line by
    ``doc_id`` and position is kept; null ids sort last, and rows that share an id are ordered by
    text hash. Adds ``n_lines`` and ``n_removed_lines``, both of which exclude blank lines.

    Lines are split on line feeds, may have any length, and are compared after trimming whitespace, using
    64-bit hashes of the lines and their shingles. Blank lines are always kept, so a null or empty text is
    unchanged. Rows with the same id and text count as one document and get the same result. By default every
    row is returned. Other columns pass through, and existing columns with an output's name are overwritten.

    A near-duplicate document retains only its most heavily edited lines. ``drop_remnants`` drops such rows: those
    whose lines shared with a single earlier document have more characters than either document otherwise retains.
    """
    with Scratch(docs.sparkSession, SPARK_CONF) as scratch:
        occurrences = _explode_lines(docs)
        (n_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
        members = _build_lsh_buckets(occurrences, n_bytes or 0, similarity, scratch)
        lines = scratch.hold(_find_first_occurrences(occurrences, members, scratch))
        candidates = lines.where("line IS NOT NULL")
        with Scratch(
            scratch.spark, _get_linking_conf(members, candidates)
        ) as linking_scratch:
            roots = scratch.hold(
                _link_buckets(members, candidates, similarity, linking_scratch)
            )
        with_roots = with_component_root(candidates.drop("line"), "line_id", roots)
        representatives = scratch.hold(
            with_roots.groupBy("root").agg(
                F.min("place").alias("place"), count("*").alias("n")
            )
        )
        singletons = lines.where("line IS NULL")
        kept_positions = representatives.select("place.*").union(
            singletons.select("place.*")
        )
        # Sorting on a leading numeric key is much faster than sorting on a struct.
        by_document = kept_positions.groupBy("document.text_hash", "document")
        kept = by_document.agg(collect_list("line_no").alias("line_nos")).drop(
            "text_hash"
        )
        if drop_remnants:
            # Remove a near-duplicate document's remaining lines too, so the final filter drops it as fully deduplicated.
            with_representatives = join_salted(
                with_roots.drop("place"), representatives, "root", "n", col("line_id")
            )
            canonical_positions = singletons.unionByName(
                with_representatives, allowMissingColumns=True
            )
            kept = kept.join(
                _find_near_duplicate_documents(
                    occurrences, canonical_positions, scratch
                ),
                "document",
                "left_anti",
            )
        deduplicated = _rebuild_documents(docs, scratch.keep(kept))
    return (
        deduplicated.where("n_lines = 0 OR n_removed_lines < n_lines")
        if drop_remnants
        else deduplicated
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = with_generated_column(
        docs.select("doc_id", "text"), "document", document_key()
    )
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    return (
        lines.select(
            struct("document", "line_no").alias("place"),
            _trim_line(col("raw")).alias("line"),
        )
        .where("line != ''")
        .withColumn("line_id", xxhash64("line"))
    )


def _build_lsh_buckets(
    occurrences: DataFrame, n_bytes: int, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return ``bucket`` and ``line_id`` for buckets with multiple distinct lines. ``n_bytes`` is the total text size."""
    lines = occurrences.groupBy("line_id").agg(first("line").alias("line"))
    with Scratch(
        scratch.spark, _get_signature_conf(scratch.spark, n_bytes)
    ) as banding_scratch:
        with override_session_conf(scratch.spark, banding_scratch.settings):
            buckets = banding_scratch.hold(similarity.buckets(lines, "line_id"))
        slots = _assign_bucket_slots(buckets, scratch).repartition(
            _compute_task_count(scratch.spark, n_bytes), "slot"
        )
        collisions = slots.withColumn(
            "n", count("*").over(Window.partitionBy("slot"))
        ).where("crowded OR n > 1")
        return scratch.hold(
            collisions.selectExpr(
                "IF(crowded, slot ^ line_id, slot) AS bucket", "line_id"
            )
        )


def _assign_bucket_slots(buckets: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each row a partition key, ``slot``: its bucket, salted with ``line_id`` if the bucket is hot (``crowded``).

    A bucket with multiple sampled lines is known to have collisions, so its rows needn't be co-located and are
    spread across all tasks. Sampling only affects partitioning, never the result.
    """
    sampled_counts = (
        buckets.where(f"line_id % {CROWD_PROBE} = 0")
        .groupBy("bucket")
        .count()
        .where("count > 1")
    )
    hot_buckets = (
        sampled_counts.orderBy(desc("count"), "bucket")
        .limit(SHARES)
        .selectExpr("bucket", "true AS crowded")
    )
    flagged = buckets.join(broadcast(scratch.hold(hot_buckets)), "bucket", "left")
    return flagged.selectExpr(
        "IF(crowded, bucket ^ line_id, bucket) AS slot", "line_id", "crowded"
    )


def _compute_task_count(spark: SparkSession, n_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, -(-n_bytes // SIGNATURE_TASK_BYTES)
    )


def _get_signature_conf(spark: SparkSession, n_bytes: int) -> dict[str, str]:
    """Return settings that leave spare capacity in each task's fast hash map, which falls back after two collisions."""
    return {
        **SPARK_CONF,
        "spark.sql.shuffle.partitions": str(_compute_task_count(spark, n_bytes)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "21",
    }


def _get_linking_conf(members: DataFrame, candidates: DataFrame) -> dict[str, str]:
    """Return settings that size linking's many shuffles by the candidate lines rather than the whole corpus."""
    (n_bytes,) = candidates.agg(F.sum(octet_length("line"))).first()
    n_tasks = _compute_task_count(
        members.sparkSession, (n_bytes or 0) + MEMBER_BYTES * members.count()
    )
    return {**SPARK_CONF, "spark.sql.shuffle.partitions": str(n_tasks)}


def _find_first_occurrences(
    occurrences: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``line_id`` with its first ``place`` and number of ``copies``, plus its ``line`` if it shares a bucket."""
    member_ids = scratch.hold(members.select("line_id").distinct())
    flagged = KeyBloomFilter(member_ids, "line_id", scratch).marked(occurrences)
    pruned = flagged.selectExpr(
        "line_id", "struct(place, IF(may_match, line, NULL) AS line) AS occurrence"
    )
    return (
        pruned.unionByName(member_ids, allowMissingColumns=True)
        .groupBy("line_id")
        .agg(
            F.min("occurrence").alias("first"),
            count("occurrence").alias("copies"),
            count("*").alias("n"),
        )
        .selectExpr(
            "line_id",
            "first.place",
            "copies",
            "IF(n > copies, first.line, NULL) AS line",
        )
    )


def _link_buckets(
    members: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    scratch: Scratch,
) -> DataFrame:
    """Return the same component roots as verifying all pairs in every bucket, without generating them all.

    Each line is first verified against its bucket's leader: the most frequent line, which is usually the
    original of the others. This resolves a bucket of near-duplicates in linear time. After that, only
    pairs of lines still in different components can change the result.
    """
    lines = candidates.select("line_id", "line")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        distinct_pairs = scratch.hold(pairs.distinct())
        with_counts = join_salted(
            distinct_pairs,
            scratch.hold(distinct_pairs.groupBy("a").count()),
            "a",
            "count",
            col("b"),
        )
        batches = (
            with_counts.join(lines.toDF("b", "line_b"), "b")
            .groupBy("a", expr(f"pmod(b, 1 + count div {BATCH_PARTNERS}) AS batch"))
            .agg(collect_list(struct("b", "line_b")).alias("partners"))
        )
        return similarity.verified(
            batches.join(lines.toDF("a", "line"), "a").repartition("batch", "a")
        )

    by_bucket = members.join(candidates, "line_id").groupBy("bucket")
    leaders = by_bucket.agg(
        expr("max(struct(copies, line_id)).line_id AS leader"), expr("count(*) AS n")
    )
    with_leaders = join_salted(
        members, scratch.hold(leaders), "bucket", "n", col("line_id")
    )
    followers = scratch.hold(with_leaders.where("line_id != leader").drop("n"))
    roots = find_connected_components(
        verify_pairs(followers.selectExpr("leader AS a", "line_id AS b")), scratch
    )
    unresolved = _find_unresolved_followers(
        scratch.hold(with_component_root(followers.drop("leader"), "line_id", roots)),
        scratch,
    )
    sketches = scratch.hold(
        similarity.sketches(
            lines.join(unresolved, "line_id", "left_semi").repartition("line_id")
        )
    )
    extra_edges = verify_pairs(
        _build_cross_component_pairs(unresolved.join(sketches, "line_id"), similarity)
    )
    return find_connected_components(extra_edges.union(roots), scratch)


def _find_unresolved_followers(followers: DataFrame, scratch: Scratch) -> DataFrame:
    """Return followers in buckets that span multiple components, with the largest component as ``main_root``."""
    bucket_stats = (
        followers.groupBy("bucket", "root")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            expr("max_by(root, n) AS main_root"),
            expr("sum(n) AS n_all"),
            expr("sum(n) - max(n) AS n_outside"),
        )
    )
    unresolved_buckets = scratch.hold(bucket_stats.where("n_outside > 0"))
    return scratch.hold(
        join_salted(followers, unresolved_buckets, "bucket", "n_all", col("line_id"))
    )


def _build_cross_component_pairs(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Pair each line outside its bucket's main component with lines in its other components, prefiltered by sketch."""

    def assign_tiles(
        df: DataFrame,
        tile_col: str,
        size_col: str,
        other_tile_col: str,
        other_size_col: str,
    ) -> DataFrame:
        with_tile = df.withColumn(
            tile_col, expr(f"pmod(line_id, 1 + {size_col} div {TILE_LINES})")
        )
        return with_tile.withColumn(
            other_tile_col,
            expr(f"explode(sequence(0L, {other_size_col} div {TILE_LINES}))"),
        )

    join_keys = ["bucket", "tile_row", "tile_column"]
    non_main_lines = assign_tiles(
        lines.where("root != main_root"),
        "tile_row",
        "n_outside",
        "tile_column",
        "n_all",
    )
    partners = assign_tiles(
        lines, "tile_column", "n_all", "tile_row", "n_outside"
    ).selectExpr(
        *join_keys,
        "line_id AS partner_id",
        "root AS partner_root",
        "sketch AS partner_sketch",
    )
    is_cross_component = expr("partner_root = main_root OR root < partner_root")
    may_be_similar = similarity.may_be_similar(col("sketch"), col("partner_sketch"))
    pairs = non_main_lines.join(partners, join_keys).where(
        is_cross_component & may_be_similar
    )
    return pairs.selectExpr(
        "least(line_id, partner_id) AS a", "greatest(line_id, partner_id) AS b"
    )


def _find_near_duplicate_documents(
    occurrences: DataFrame, canonical_positions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each ``document`` that mostly duplicates another. ``canonical_positions`` maps lines to the kept ``place``."""
    line_lengths = occurrences.selectExpr(
        "line_id", "place.document", "length(line) AS n_chars"
    )
    sources = scratch.hold(
        canonical_positions.selectExpr("line_id", "copies", "place.document AS source")
    )
    with_sources = join_salted(
        line_lengths, sources, "line_id", "copies", col("document")
    )
    overlaps = scratch.hold(
        with_sources.groupBy("document", "source").agg(
            F.sum("n_chars").alias("n_chars")
        )
    )
    original_chars = overlaps.where("document = source").select("document", "n_chars")
    large_overlaps = scratch.hold(
        overlaps.join(original_chars.toDF("document", "n_own"), "document").where(
            "n_chars > n_own"
        )
    )
    source_stats = scratch.hold(
        large_overlaps.groupBy("source")
        .count()
        .join(original_chars.toDF("source", "n_source"), "source")
    )
    return join_salted(
        large_overlaps, source_stats, "source", "count", col("document")
    ).where("2 * n_chars > n_source")


def _rebuild_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    document_col = unique_column_name(docs, "document")
    line_nos_col = unique_column_name(docs, "line_nos")
    kept_line_nos = coalesce(line_nos_col, array().cast("array<int>"))

    def build_result(lines: Column, blank_line_nos: Column) -> Column:
        kept_lines = transform(
            sort_array(concat(kept_line_nos, blank_line_nos)),
            lambda line_no: lines[line_no],
        )
        n_lines = (size(lines) - size(blank_line_nos)).cast("long")
        return struct(
            when(isnotnull("text"), array_join(kept_lines, "\n")).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(kept_line_nos)).alias("n_removed_lines"),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        blank_line_nos = F.filter(
            index_range(size(lines)),
            lambda line_no: ltrim(lines[line_no], lit(WHITESPACE)) == "",
        )
        return let(
            blank_line_nos, lambda bound_line_nos: build_result(lines, bound_line_nos)
        )

    joined = docs.withColumn(document_col, document_key()).join(
        kept.toDF(document_col, line_nos_col), document_col, "left"
    )
    return with_struct_fields(
        joined, let(split(null_to_empty("text"), "\n"), rebuild_from_lines)
    ).drop(document_col, line_nos_col)


def _trim_line(line: Column) -> Column:
    # Trimming by a character set scans the whole line, so only trim lines that need it.
    needs_trim = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in WHITESPACE)
    )
    return when(needs_trim, btrim(line, lit(WHITESPACE))).otherwise(line)

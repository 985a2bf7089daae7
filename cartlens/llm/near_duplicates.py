"""Near-duplicate detection using LSH banding over SetSketch registers, verified against full shingle sets.

1. Sketch all texts in one scan. Link documents with identical shingle sets directly and keep one representative.
2. Bucket sets that match on a band of registers. Sets that share no bucket need no further work.
3. Compare each remaining set with one leader, the most connected set in its buckets. This links most of a
   near-duplicate cluster with one comparison per member, regardless of cluster size.
4. Split buckets that still span multiple components into blocks, and compare the remaining pairs in tiles of two
   blocks. Comparisons are not capped, so every edge within a bucket is either found or implied transitively.

Each comparison first estimates similarity from the sketches. Text is shuffled to a tile only for members that pass
this filter, and a tile emits at most one edge per member.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.components import EDGE_SCHEMA, connected_components, relabel
from cartlens.llm.shingles import BAND_REGISTERS, ShingleMatcher, build_shingle_sets
from cartlens.llm.text import sanitise_text, make_temp_column_name, with_text_columns
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.workspace import materialize, materialize_columns, release_materialized

# Approximate number of sets per block. A set with more than SHINGLES_PER_SLOT shingles takes multiple slots.
BLOCK_SLOTS = 256
SHINGLES_PER_SLOT = 2000


def _slot_count() -> Column:
    return F.least(F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT), F.lit(BLOCK_SLOTS))


def _find_bucket_members(sets: DataFrame, n_bands: int) -> DataFrame:
    """Return ``key``, ``band``, ``bucket`` and bucket ``size`` for the members of buckets with more than one set."""
    band = F.col("band")
    band_registers = F.substring(
        "registers", band * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS)
    )
    banded = sets.select(
        "key", "registers", F.explode(F.lit(list(range(n_bands)))).alias("band")
    )
    entries = banded.select(
        "key", "band", F.xxhash64(band, band_registers).alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return null_safe_join(entries, shared_buckets, ["bucket"])


def _with_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each set to its text. If the keys are small enough to broadcast, only matching texts are shuffled."""
    matching_texts = texts.join(
        broadcast_if_small(sets.select("key")), "key", "left_semi"
    )
    return sets.join(
        matching_texts.dropDuplicates(["doc_id", "key"]), ["doc_id", "key"]
    )


def _build_leader_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build a tile pairing each set with its leader: the set in its buckets with the most bucket collisions."""
    with_collisions = members.join(candidates.select("key", "company"), "key")
    bucket_leaders = with_collisions.groupBy("bucket").agg(
        F.max(F.struct("company", "key")).alias("leader")
    )
    set_leaders = (
        null_safe_join(members, bucket_leaders, ["bucket"])
        .groupBy("key")
        .agg(F.max("leader")["key"].alias("leader"))
    )
    pairs = set_leaders.where(F.col("key") != F.col("leader")).withColumnRenamed(
        "key", "tile"
    )
    tiles = pairs.select("tile", F.explode(F.array("tile", "leader")).alias("key"))
    return tiles.withColumns(
        {"band": F.lit(0), "side": F.col("key"), "component": F.col("key")}
    )


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those ``outside`` the largest one."""
    sets = relabel(
        candidates.select("key", "n_shingles", F.col("doc_id").alias("component")),
        "component",
        roots,
    )
    with_components = members.join(sets, "key")
    component_stats = with_components.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
    )
    unresolved = null_safe_join(
        with_components, bucket_stats.where(F.col("n_components") > 1), ["bucket"]
    )
    return unresolved.withColumn("outside", F.col("component") != F.col("main")).drop(
        "n_components", "main"
    )


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, similarity: ShingleMatcher
) -> DataFrame:
    """Prune the ``outside`` members of large buckets that provably cannot match another component in the bucket.

    A set's overlap with another component is bounded by its shingles that occur in multiple components. If that bound
    is too low even against the bucket's smallest set, it cannot match. This avoids pairing pages that share only
    boilerplate.
    """
    is_large_bucket = F.col("size") > BLOCK_SLOTS
    large_bucket_sets = (
        members.where(is_large_bucket)
        .groupBy("key", "component")
        .agg(F.max("outside").alias("outside"))
    )
    texts = large_bucket_sets.join(candidates.select("key", "text"), "key")

    def build_signed_shingle_sets(batch):
        return [
            [
                hashes.view("int64")
                for hashes in build_shingle_sets(batch, similarity.width)
            ]
        ]

    shingle_sets = with_text_columns(
        texts, build_signed_shingle_sets, "shingles array<bigint>"
    )
    shingles = shingle_sets.select(
        "key", "component", "outside", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("shared"))
        .where("shared")
    )
    shared_counts = (
        null_safe_join(shingles.where("outside"), shared_shingles, ["shingle"])
        .groupBy("key")
        .agg(F.count("*").alias("n_shared"))
    )
    (numerator, denominator), n_shared, n_shingles = (
        similarity.ratio,
        F.coalesce("n_shared", F.lit(0)),
        F.col("n_shingles"),
    )
    min_union_size = F.greatest(n_shingles, n_shingles + F.col("smallest") - n_shared)
    can_match = denominator * n_shared >= numerator * min_union_size
    return (
        members.join(shared_counts, "key", "left")
        .where(can_match | ~is_large_bucket | ~F.col("outside"))
        .drop("n_shared")
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each ``outside`` member with every other member of its bucket exactly once.

    Members of the largest component are not paired with each other.
    """
    outside = F.col("outside")
    block = F.col("block")
    other_block = F.col("other")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(_slot_count() * outside.cast("int")) / BLOCK_SLOTS).alias(
            "n_outer"
        ),
        F.ceil(F.sum(_slot_count() * (~outside).cast("int")) / BLOCK_SLOTS).alias(
            "n_inner"
        ),
    )
    block_id = F.when(outside, F.pmod("key", n_outer)).otherwise(
        n_outer + F.pmod("key", n_inner)
    )
    n_paired_blocks = n_outer + F.when(outside, n_inner).otherwise(0)
    with_blocks = null_safe_join(
        members, block_counts.where(n_outer > 0), ["bucket"]
    ).withColumn("block", block_id)
    return with_blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    ).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.when(block == other_block, F.col("key")).otherwise(block).alias("side"),
        "key",
        "band",
        "component",
    )


def _links_within(
    tiles: DataFrame, candidates: DataFrame, similarity: ShingleMatcher
) -> DataFrame:
    """Return edges connecting similar sets in each tile, filtering on sketch estimates before exact verification."""

    def join_and_partition_by_tile(rows: DataFrame, *columns: str) -> DataFrame:
        return (
            rows.join(candidates.select("key", *columns), "key")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )

    likely_matches = join_and_partition_by_tile(
        tiles, "n_shingles", "registers"
    ).mapInArrow(similarity.suspects, "tile bigint, key bigint")
    return join_and_partition_by_tile(likely_matches, "doc_id", "text").mapInArrow(
        similarity.confirmed_links, EDGE_SCHEMA
    )


def _find_component_roots(
    sketched: DataFrame, texts: DataFrame, similarity: ShingleMatcher
) -> DataFrame:
    """Compute the connected components of the similarity graph over the sketched documents."""
    linkable = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    representatives = linkable.groupBy("digest").agg(
        F.min(F.struct("doc_id", "key", "n_shingles", "registers")).alias("first")
    )
    sets = materialize_columns(representatives.select("digest", "first.*"))
    digest_roots = sets.select("digest", F.col("doc_id").alias("root"))
    exact_match_edges = (
        null_safe_join(linkable, digest_roots, ["digest"])
        .select("doc_id", "root")
        .where(F.col("doc_id") != F.col("root"))
    )

    members = materialize_columns(_find_bucket_members(sets, similarity.n_bands))
    collision_counts = members.groupBy("key").agg(
        F.sum(F.col("size") - 1).alias("company")
    )
    candidates = materialize_columns(
        _with_texts(sets.drop("digest").join(collision_counts, "key"), texts)
    )
    leader_roots = connected_components(
        _links_within(_build_leader_tiles(members, candidates), candidates, similarity)
    )

    unresolved = materialize(
        _find_unresolved_members(members, candidates, leader_roots)
    )
    matchable = materialize(
        _prune_unmatchable_members(unresolved, candidates, similarity)
    )
    block_edges = materialize(
        _links_within(_build_block_tiles(matchable), candidates, similarity)
    )
    roots = connected_components(
        exact_match_edges.union(leader_roots).union(block_edges)
    )
    release_materialized(
        sets, members, candidates, leader_roots, unresolved, matchable, block_edges
    )
    return roots


def find_near_duplicates(
    documents: DataFrame, similarity: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts are never truncated, and the similarity threshold is inclusive. A text that is null or has no words never
    matches. Rows with the same id are all returned and share their edges. A row with a null id never matches and is
    kept. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sketches = with_text_columns(
        texts, similarity.sketch, "n_shingles bigint, digest binary, registers binary"
    )
    sketched = materialize_columns(sketches.drop("text"))
    rows = sketched.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    roots = _find_component_roots(sketched, texts, similarity)
    grouped = materialize_columns(relabel(rows, "component_id", roots))
    release_materialized(sketched, roots)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleMatcher = ShingleMatcher()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates`` with all their columns, one row per non-null id."""
    keep_flags = (
        find_near_duplicates(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    id_col = make_temp_column_name()
    row_number_col = make_temp_column_name()
    duplicates = materialize(
        keep_flags.where(~F.col("kept") | (F.col("count") > 1)).withColumnRenamed(
            "doc_id", id_col
        )
    )
    join_condition = F.col("doc_id") == F.col(id_col)
    repeated_ids = duplicates.where("kept").select(id_col)
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select(id_col)), join_condition, "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    ranked = repeated_rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
    )
    return unique_rows.union(
        ranked.where(F.col(row_number_col) == 1).drop(row_number_col)
    )

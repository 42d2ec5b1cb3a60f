"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A to Z lower-cased. Each document becomes a set
of ``width``-word shingles, stored as 64-bit hashes; a shorter text is a single shingle. Two sets
match, or *link*, if their similarity meets the threshold.

1. Count shingles across the corpus and sort each set by ascending document frequency. Two sets can
   only match if their prefixes share a shingle, so prefix filtering prunes most documents.
2. Deduplicate identical sets.
3. Group sets that share a prefix shingle into blocks of bounded size, and pair each set with every
   block in which a candidate match shares one of its prefix shingles.
4. Run a DivideSkip T-occurrence search on each block pair, counting the full overlap. It returns
   one row per set, with one edge and a link count, and never emits the matching pairs.
5. Compute the connected components of those edges to get the groups.

A large cluster of near-duplicates would require comparing all pairs of its blocks. To avoid this,
a first pass compares each of its blocks with just one of them. Sets connected by that pass are
marked ``settled`` and need not be compared with each other again.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, least, lit, posexplode

from pricetide.llm.arrays import to_utf8_bytes, sizes_to_offsets, run_bounds
from pricetide.llm.divide_skip import InvertedIndex
from pricetide.llm.frames import (
    pack_extra_columns,
    shuffle_partitions,
    run_and_materialize,
    unpack_extra_columns,
)
from pricetide.llm.shards import (
    SHARD_BYTES,
    Shards,
    corpus_counts,
    count_across_shards,
    row_key,
)
from pricetide.llm.words import NON_SPACE, RunHasher, Words
from pricetide.operators.components import connected_components
from pricetide.runtime.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_SETS = 256

# A set with more shingles than this occupies multiple slots in its block.
_SHINGLES_PER_SLOT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    count_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Two rows are linked if their similarity is at least ``min_similarity``. The comparison uses
    integer arithmetic, so pairs exactly at the threshold are included. ``component_id`` is the
    smallest id in the connected component. ``count_links`` adds each row's ``n_links``, at the
    cost of comparing all near-duplicates pairwise. It does not affect the groups.

    A text that is null or has no words has an empty set and no links. Long texts are not
    truncated. Each row is a separate document, so duplicate rows are linked, but sharing an id is
    not enough. A row with a null id is linked as usual, but never supplies the ``component_id``.
    """
    groups = _compute_groups(
        docs, min_similarity, width, count_links, shard_bytes, block_sets
    )
    return groups.drop("key", "is_first", *([] if count_links else ["n_links"]))


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``.

    Texts with no words belong to no group and are only deduplicated on exact id and text.
    """
    groups = _compute_groups(
        docs, min_similarity, width, False, shard_bytes, block_sets
    )
    rows = pack_extra_columns(docs).withColumn("key", row_key()).dropDuplicates(["key"])
    return unpack_extra_columns(
        rows.join(groups.filter("NOT is_first"), "key", "left_anti"), like=docs
    )


def _compute_groups(
    docs: DataFrame,
    min_similarity: float,
    width: int,
    count_links: bool,
    shard_bytes: int,
    block_sets: int,
) -> DataFrame:
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError("min_similarity must be in (0, 1] and width at least 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)

    def build_groups() -> DataFrame:
        shards = Shards(docs.select("doc_id", "text"), shard_bytes)
        doc_sets = materialize(_frequency_ordered_sets(shards, width, threshold))
        members = shards.for_every_row(doc_sets.drop("shared"))
        sets = materialize(_distinct_sets(doc_sets, members))
        candidates = sets.filter("shared IS NOT NULL").drop("first_id", "first_key")
        links = _find_similar_sets(candidates, threshold, block_sets, count_links)
        return _label_components(members, sets, links)

    return run_and_materialize(docs.sparkSession, build_groups)


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and each set's size."""
    words = Words(to_utf8_bytes(texts), NON_SPACE, fold_case=True)
    starts, lengths, doc_indices = words.shingles(width)
    hashes = RunHasher(words)(starts, lengths)
    bounds = run_bounds(doc_indices).tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    distinct = run_bounds(hashes, doc_indices)[:-1]
    return hashes[distinct], np.bincount(doc_indices[distinct], minlength=len(texts))


def _frequency_ordered_sets(
    shards: Shards, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's set size, digest (``set_id``) and ``shared`` shingles, rarest first.

    Shingles unique to the row are omitted. ``shared`` is null if too few remain for any match, or
    if another row in the shard already emitted the same set. Otherwise a matching set must share
    a shingle with a document frequency of at most ``prefix_holders``.
    """
    shard_count = shards.count

    def order_sets(docs: pa.Table, shard_counts: pa.Table) -> pa.Table:
        hashes, sizes = _shingle_sets(docs["text"], width)
        doc_freqs = corpus_counts(hashes, shard_counts, shard_count)
        bounds = sizes_to_offsets(sizes)
        n_shared = np.diff(sizes_to_offsets(doc_freqs > 1)[bounds])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        set_ids, seen = [], {None}
        shared = [None] * len(docs)
        max_prefix_freqs = np.zeros(len(docs), np.int64)
        for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
            set_ids.append(
                xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
            )
            if n_shared[row] >= min_overlap[row] and set_ids[row] not in seen:
                seen.add(set_ids[row])
                freq_order = start + np.argsort(doc_freqs[start:end], kind="stable")
                shared[row] = hashes[freq_order[-n_shared[row] :]].view(np.int64)
                max_prefix_freqs[row] = doc_freqs[freq_order[-min_overlap[row]]]
        return pa.table(
            {
                "key": docs["key"],
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "set_id": pa.array(set_ids, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "prefix_holders": max_prefix_freqs,
            }
        )

    counts = count_across_shards(
        shards, lambda docs: _shingle_sets(docs["text"], width)[0]
    )
    fields = (
        "n_shingles bigint, set_id binary, shared array<bigint>, prefix_holders bigint"
    )
    return shards.receive(
        counts, order_sets, f"{shards.carried('key', 'doc_id')}, {fields}"
    )


def _distinct_sets(doc_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, keeping their row count (``copies``) and smallest id and key."""
    set_counts = (
        members.filter("set_id IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("first_key"),
        )
    )
    # A set whose prefix shingles occur only in its exact duplicates cannot match another set.
    shingles = (
        doc_sets.groupBy("set_id")
        .agg(
            expr("any_value(shared, true) AS shared"),
            expr("max(prefix_holders) > count(*) AS may_link"),
        )
        .filter("may_link")
    )
    return set_counts.join(shingles.drop("may_link"), "set_id", "left")


def _find_similar_sets(
    sets: DataFrame, threshold: Fraction, block_sets: int, count_links: bool
) -> DataFrame:
    """Return an edge (``joined_to``) and match count (``links``) per block pair and matched set."""
    prefixes = _prefix_shingles(sets, threshold)
    blocks = _salt_into_blocks(_assign_partition_keys(prefixes), block_sets)
    hot_key_blocks = blocks.filter("n_blocks > 1")
    if count_links or hot_key_blocks.isEmpty():
        return _meet(sets, _candidate_block_pairs(prefixes, blocks), threshold)
    first_pass_links = _meet(sets, _first_block_pairs(hot_key_blocks), threshold)
    blocks = _salt_into_blocks(
        _reassign_large_components(blocks, first_pass_links, block_sets), block_sets
    )
    return first_pass_links.union(
        _meet(sets, _candidate_block_pairs(prefixes, blocks), threshold)
    )


def _prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set's prefix: the shingles that could be the rarest one shared with a match.

    A later position leaves fewer shingles to overlap (positional filtering). ``reach`` is the size
    of the largest set that could still match from that position.
    """
    num = threshold.numerator
    denom = threshold.denominator
    prefix_size = expr(
        f"CAST(size(shared) - (n_shingles * {num} - 1) DIV {denom} AS INT)"
    )
    return sets.select(
        "set_id",
        "n_shingles",
        F.size("shared").cast("long").alias("n_shared"),
        posexplode(F.slice("shared", 1, prefix_size)).alias("place", "shingle"),
    ).selectExpr(
        "set_id",
        "n_shingles",
        "shingle",
        f"(n_shared - place) * {num + denom} DIV {num} - n_shingles AS reach",
    )


def _assign_partition_keys(prefixes: DataFrame) -> DataFrame:
    """Assign a partition key (``home``) and slot count (``places``) to each set that may match.

    The keys do not affect correctness. Using the minimum hash among a set's neighbours co-locates
    most matches. The smaller set of a matching pair always has a ``reach`` of at least its size.
    """
    leader = expr("min(xxhash64(set_id)) FILTER (WHERE reach >= n_shingles) AS leader")
    leaders = (
        prefixes.groupBy("shingle")
        .agg(leader, count("*").alias("holders"))
        .filter("holders > 1 AND leader IS NOT NULL")
    )
    n_slots = ceil(F.max("n_shingles") / _SHINGLES_PER_SLOT)
    return (
        prefixes.join(leaders, "shingle")
        .groupBy("set_id")
        .agg(
            F.min("leader").alias("home"),
            n_slots.alias("places"),
            lit(False).alias("settled"),
        )
    )


def _salt_into_blocks(assignments: DataFrame, block_sets: int) -> DataFrame:
    """Salt each partition key into ``n_blocks`` blocks by size, and add each set's ``block``."""
    assignments = materialize(assignments)
    block_counts = assignments.groupBy("home").agg(
        ceil(F.sum("places") / block_sets).alias("n_blocks")
    )
    block = expr("xxhash64(home, pmod(xxhash64(set_id), n_blocks))")
    return materialize(
        assignments.join(block_counts, "home").withColumn("block", block)
    )


def _first_block_pairs(hot_key_blocks: DataFrame) -> DataFrame:
    salts_expr = "if(block = xxhash64(home, 0L), sequence(0L, n_blocks - 1), array(0L))"
    exploded = hot_key_blocks.selectExpr(
        "set_id", "home", "block", f"explode({salts_expr}) AS salt"
    )
    return exploded.selectExpr("set_id", "block", "xxhash64(home, salt) AS other")


def _reassign_large_components(
    blocks: DataFrame, links: DataFrame, block_sets: int
) -> DataFrame:
    """Give each component that fills a block its own partition key and mark it ``settled``."""
    members = _find_components(links).selectExpr(
        "stack(2, set_id, component) AS set_id", "component"
    )
    new_keys = members.distinct().selectExpr(
        "set_id", "xxhash64(component, 'settled') AS new_home"
    )
    size_flags = (
        blocks.join(new_keys, "set_id")
        .groupBy("new_home")
        .agg((F.sum("places") >= block_sets).alias("is_large"))
    )
    return blocks.join(
        new_keys.join(size_flags, "new_home"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "if(is_large, new_home, home) AS home",
        "places",
        "is_large IS TRUE AS settled",
    )


def _candidate_block_pairs(prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each set and its ``block`` with every block (``other``) that may contain a match.

    Candidates are joined at partition level before block level, so comparisons within a
    ``settled`` partition are pruned in one step.
    """
    left = prefixes.join(blocks, "set_id")
    right = left.withColumnsRenamed({"home": "other_home", "block": "other"})
    block_stats = right.groupBy("shingle", "other_home", "other").agg(
        F.min("n_shingles").alias("least_size"), F.max("reach").alias("most_reach")
    )
    partition_stats = block_stats.groupBy("shingle", "other_home").agg(
        F.min("least_size").alias("least_size"), F.max("most_reach").alias("most_reach")
    )
    size_filter = "reach >= least_size AND n_shingles <= most_reach"
    return (
        left.join(partition_stats, "shingle")
        .filter(f"{size_filter} AND NOT (settled AND home = other_home)")
        .drop("least_size", "most_reach")
        .join(block_stats, ["shingle", "other_home"])
        .filter(size_filter)
        .select("set_id", "block", "other")
        .distinct()
    )


def _meet(sets: DataFrame, block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    pair_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    return materialize(
        sets.join(block_pairs.withColumns(pair_key).drop("other"), "set_id")
        .repartition(shuffle_partitions(sets.sparkSession), *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(
            lambda block_pair: _search_block_pair(block_pair, threshold),
            "set_id binary, joined_to binary, links bigint",
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("set_id AS a", "joined_to AS b")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _search_block_pair(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Index the sets in the ``low`` block and probe the index with each set in the ``high`` block.

    When a block is paired with itself, each set is compared only with earlier sets to avoid
    double-counting links. Sets are sorted by size, so the length filter is a range lookup.
    """
    sets = sets.sort_by([("block", "ascending"), ("n_shingles", "ascending")])
    sizes, copies, blocks = (
        sets[name].to_numpy() for name in ("n_shingles", "copies", "block")
    )
    shingles = [row.values.to_numpy() for row in sets["shared"]]
    n_indexed = int(np.sum(blocks == sets["low"][0].as_py()))
    index = InvertedIndex(shingles[:n_indexed])
    num = threshold.numerator
    denom = threshold.denominator

    link_counts = np.zeros(len(sets), np.int64)
    groups = np.arange(len(sets))
    for query in np.flatnonzero(blocks == sets["high"][0].as_py()).tolist():
        size = int(sizes[query])
        candidate_sizes = sizes[: min(query, n_indexed)]
        start, stop = np.searchsorted(
            candidate_sizes, [-(-size * num // denom), size * denom // num + 1]
        )
        min_overlap = -(-(candidate_sizes[start:stop] + size) * num // (num + denom))
        matches = index.search(shingles[query], int(start), min_overlap)
        if len(matches):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[groups[matches]] = True
            groups[merge_mask[groups]] = groups[query]

    set_ids = sets["set_id"].to_pylist()
    min_ids = {
        group: set_id
        for set_id, group in sorted(zip(set_ids, groups.tolist()), reverse=True)
    }
    joined_to = pa.array([min_ids[group] for group in groups.tolist()], pa.binary())
    edges = pa.table(
        {"set_id": sets["set_id"], "joined_to": joined_to, "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _label_components(
    members: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Label each row with its component's smallest id and size, and its own link count."""
    labelled = materialize(
        sets.join(_find_components(links), "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .selectExpr(
            "set_id",
            "first_id",
            "first_key",
            "copies",
            "coalesce(component, set_id) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first_id").alias("group_id"),
        F.min("first_key").alias("group_key"),
        F.sum("copies").alias("group_size"),
    )
    return members.join(
        labelled.join(component_stats, "component"), "set_id", "left"
    ).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(group_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS component_size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(group_key, key) = key AS is_first",
    )

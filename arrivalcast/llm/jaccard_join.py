"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the corpus would not fit in a task's memory, so the sets are first partitioned into clusters such
that every similar pair shares a cluster, and each cluster gets its own trees:

1. Deduplication: documents with identical sets form an equivalence class, and only its representative is processed.
2. Pruning: a set with too many shingles that occur nowhere else cannot match. Counting the shingles in one hash
   range rules out most documents at a fraction of the cost of counting them all.
3. Prefix filtering: two similar sets share one of their rarest shingles, so sets connected by such shingles form a
   cluster. Boilerplate passages are not rare and so connect nothing. If chance overlaps connect very many sets,
   their cluster is split back into small, overlapping buckets (the ``circle`` column) that each share one shingle.
4. Verification: each cluster is split into blocks of bounded size. One R-tree per tile (pair of blocks) generates
   candidate pairs, which are verified against the full sets; see ``count_tree``.

Counts are pre-aggregated and joins read materialised tables on both sides, so adaptive query execution can split
the skewed partitions of a frequent shingle, class or cluster. No step collects rows to the driver.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, quoted
from arrivalcast.llm.batches import map_groups, map_texts
from arrivalcast.llm.components import connected_components
from arrivalcast.llm.count_tree import meets_jaccard_threshold, find_similar_sets
from arrivalcast.llm.ragged import (
    Words,
    from_lists,
    lengths_to_offsets,
    mix_hashes,
    to_lists,
)
from arrivalcast.llm.tables import SaveFn, filter_by_ids, saved, workspace

# Fixed cost of a set in a block, on top of its shingles. Bounds the number of tiny sets per block.
_SET_OVERHEAD = 128
# The sampled hash range is this multiple of the fraction of a set's shingles that a matching set may lack.
_SCREEN_MARGIN = 1.6
_TILE_KEYS = ("cluster", "row", "column")


class SimilarityLinks(NamedTuple):
    """All similar pairs in a corpus, excluding pairs within a class of exact duplicates.

    ``members`` has the key, ``n_shingles`` and ``class_id``, the smallest key with the same shingle set.
    ``pairs`` has the class ids ``left_id`` < ``right_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each matches, including exact duplicates."""
        class_sizes = saved(
            self.members.groupBy("class_id").agg(F.count("*").alias("n_links"))
        )
        edges = self.pairs.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (class_id, partner)"
        )
        cross_class_counts = edges.join(
            class_sizes.toDF("partner", "n_links"), "partner"
        ).drop("partner")
        totals = cross_class_counts.union(
            class_sizes.selectExpr("class_id", "n_links - 1")
        ).groupBy("class_id")
        totals = saved(totals.agg(F.sum("n_links").alias("n_links")))
        return self.members.join(totals, "class_id").select(
            *map(quoted, self.members.columns), "n_links"
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The full text is tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words yields
    one shingle. A null or blank text has an empty set and matches nothing, not even other empty sets. Shingles are
    compared by 64-bit hashes.

    The integer column ``key`` identifies a document, and other columns are ignored. Rows with the same key are one
    document, represented by their largest set. Rows with a null key are skipped. Empty input gives empty results.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    key: str = "doc_id"
    text: str = "text"
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's key, ``n_shingles``, ``component_id`` (the smallest reachable key) and ``class_id``.

        Already connected pairs are skipped, so a huge group of near-duplicates takes linear work: its members are
        compared under two different block assignments, and only those still outside the largest component are then
        compared against every block.
        """
        with workspace(docs.sparkSession) as save:
            members, sets, clusters = self._clustered(docs, save)
            links = save(
                self._links(_build_overlapping_blocks(clusters), sets, spanning=True)
            )
            components = connected_components(links.drop("similarity"), save)
            if not (large_clusters := clusters.filter("blocks > 1")).isEmpty():
                extra_links = self._links(
                    self._all_tiles(
                        _flag_minority_groups(large_clusters, components, save), save
                    ),
                    sets,
                    spanning=True,
                )
                components = connected_components(
                    components.union(extra_links.drop("similarity")), save
                )
            labelled = members.join(
                components.toDF("class_id", "component"), "class_id", "left"
            )
            component_id = F.coalesce("component", "class_id").alias("component_id")
            return saved(
                labelled.select(
                    F.col("id").alias(self.key), "n_shingles", component_id, "class_id"
                )
            )

    def links(self, docs: DataFrame) -> SimilarityLinks:
        """Return all similar pairs of distinct sets, along with the exact-duplicate classes."""
        with workspace(docs.sparkSession) as save:
            members, sets, clusters = self._clustered(docs, save)
            tiles = self._all_tiles(
                clusters.selectExpr("*", "id AS label", "true AS stray"), save
            )
            pairs = self._links(tiles, sets, spanning=False).distinct()
            return SimilarityLinks(
                saved(members.withColumnRenamed("id", self.key)), saved(pairs)
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest key in each component and all null-key rows, preserving all columns.

        If several rows share a key, only one is kept.
        """
        key = F.col(quoted(self.key))
        duplicate_ids = (
            self.components(docs).filter(key != F.col("component_id")).select(key)
        )
        repeated_keys = saved(
            docs.groupBy(key.alias("id"))
            .count()
            .filter("count > 1 AND id IS NOT NULL")
            .select("id")
        )
        deduped = filter_by_ids(docs, self.key, duplicate_ids, "anti")
        if repeated_keys.isEmpty():
            return deduped
        sort_key = F.struct(F.length(quoted(self.text)), F.to_json(F.struct("*")))
        longest_rows = (
            filter_by_ids(deduped, self.key, repeated_keys)
            .groupBy(key)
            .agg(F.max_by(F.struct("*"), sort_key).alias("chosen"))
        )
        return filter_by_ids(deduped, self.key, repeated_keys, "anti").union(
            longest_rows.select("chosen.*")
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _clustered(
        self, docs: DataFrame, save: SaveFn
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's class, the candidate sets, and the clusters of those that pass the prefix filter."""
        texts = docs.select(
            F.col(quoted(self.key)).cast("long").alias("id"),
            F.col(quoted(self.text)).alias("text"),
        )
        texts = texts.filter("id IS NOT NULL")
        members, candidate_ids = self._screened(texts, save)
        sets = self._shingled(filter_by_ids(texts, "id", candidate_ids), 1.0).groupBy(
            "id"
        )
        sets = sets.agg(F.max(F.struct("size", "digest", "shingles")).alias("set"))
        sets = save(sets.select("id", "set.size", "set.shingles"))
        return members, sets, self._clusters(self._circles(sets, save), save)

    def _clusters(self, buckets: DataFrame, save: SaveFn) -> DataFrame:
        """Return each set's ``weight``, its ``cluster`` and that cluster's number of ``blocks``.

        Comparing within a connected component of buckets shuffles each set once, while comparing per bucket may skip
        most pairs. Each component uses the cheaper strategy; neither misses a link.
        """
        components = connected_components(buckets.select("id", "hub"), save).toDF(
            "id", "cluster"
        )
        cost_exprs = {
            "weight": "max(weight)",
            "apart": f"sum(double(weight) * greatest(volume, {self.block_shingles}))",
        }
        set_costs = save(
            components.join(
                buckets.groupBy("id").agg(*to_aliased_columns(cost_exprs)), "id"
            )
        )
        should_split = F.expr("sum(apart) < pow(sum(weight), 2) AS loose")
        cluster_stats = save(
            set_costs.groupBy("cluster").agg(
                self._block_count(F.lit(True)).alias("blocks"), should_split
            )
        )
        members = set_costs.join(cluster_stats, "cluster")
        unsplit_clusters = members.filter("NOT loose").select(
            "id", "weight", "cluster", "blocks"
        )
        if cluster_stats.filter("loose").isEmpty():
            return unsplit_clusters
        split_buckets = buckets.join(members.filter("loose"), "id", "semi")
        return save(
            unsplit_clusters.union(
                split_buckets.selectExpr(
                    "id", "weight", "circle", f"ceil(volume / {self.block_shingles})"
                )
            )
        )

    def _screened(self, texts: DataFrame, save: SaveFn) -> tuple[DataFrame, DataFrame]:
        """Return each document's class and the ids of the class representatives that may still have a match."""
        with workspace(texts.sparkSession) as save_temp:
            sketches = save_temp(
                self._shingled(texts, _SCREEN_MARGIN * (1 - self.threshold))
            )
            documents = sketches.groupBy("id").agg(
                *to_aliased_columns(
                    {"set": "max(struct(size, digest))", "rows": "count(*)"}
                )
            )
            documents = save_temp(documents.select("id", "set.*", "rows"))
            classes = documents.filter("size > 0").groupBy("size", "digest")
            classes = save_temp(
                classes.agg(
                    F.min("id").alias("class_id"), F.min_by("rows", "id").alias("rows")
                )
            )
            members = documents.join(classes.drop("rows"), ["size", "digest"], "left")
            members = members.selectExpr(
                "id", "size AS n_shingles", "coalesce(class_id, id) AS class_id"
            )

            by_shingle = sketches.select(
                "id", F.explode("shingles").alias("shingle")
            ).groupBy("shingle")
            singletons = by_shingle.agg(
                F.min("id").alias("class_id"), F.count("*").alias("holders")
            ).filter("holders = 1")
            class_stats = classes.join(
                singletons.groupBy("class_id").agg(F.count("*").alias("lone")),
                "class_id",
                "left",
            )
            max_overlap = F.expr(
                "size - CASE WHEN rows = 1 THEN coalesce(lone, 0) ELSE 0 END"
            )
            candidates = class_stats.filter(
                meets_jaccard_threshold(
                    max_overlap, F.col("size"), max_overlap, self._share
                )
            )
            return save(members), save(candidates.select("class_id"))

    def _circles(self, sets: DataFrame, save: SaveFn) -> DataFrame:
        """Bucket sets by prefix filtering so that every similar pair shares a bucket. ``hub`` is a bucket's smallest id.

        With shingles ordered from rare to common, the suffix starting at the first shingle two similar sets share is
        at least as long as their overlap in both sets. In the smaller set, it is long enough to match a set of equal
        size. Shingles with the same posting list are interchangeable here and form one bucket (``circle``).
        """
        postings = sets.select("id", "size", F.explode("shingles").alias("shingle"))
        buckets = postings.groupBy("shingle").agg(
            *to_aliased_columns(
                {"holders": "count(*)", "circle": "bit_xor(xxhash64(id))"}
            )
        )
        shared_postings = postings.join(save(buckets.filter("holders > 1")), "shingle")
        suffix_length = F.sum("count").over(
            Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("circle"))
        )
        ranked = (
            shared_postings.groupBy("id", "size", "holders", "circle")
            .count()
            .withColumn("to_end", suffix_length)
        )
        size = F.col("size")
        suffix_length = F.col("to_end")
        prefixes = ranked.filter(
            meets_jaccard_threshold(suffix_length, size, suffix_length, self._share)
        )
        can_be_smaller = meets_jaccard_threshold(
            suffix_length, size, size, self._share
        ).alias("as_smaller")
        prefixes = save(
            prefixes.select(
                "id", "circle", (size + _SET_OVERHEAD).alias("weight"), can_be_smaller
            )
        )
        agg_exprs = {
            "hub": "min(id)",
            "volume": "sum(weight)",
            "usable": "count(*) > 1 AND bool_or(as_smaller)",
        }
        return prefixes.join(
            save(
                prefixes.groupBy("circle")
                .agg(*to_aliased_columns(agg_exprs))
                .filter("usable")
            ),
            "circle",
        )

    def _shingled(self, texts: DataFrame, sample_fraction: float) -> DataFrame:
        """Return each row's set size, set digest, and the shingles in the lowest ``sample_fraction`` of the hash space."""
        width = self.width
        max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

        def shingle_batch(batch: pa.Array) -> list:
            sets = shingle_sets(batch, width)
            samples = [shingles[shingles <= max_hash] for shingles in sets]
            sample_lists = to_lists(
                np.concatenate(samples).view(np.int64),
                lengths_to_offsets([len(sample) for sample in samples]),
            )
            return [
                list(map(len, sets)),
                list(map(xxhash.xxh3_128_digest, sets)),
                sample_lists,
            ]

        return map_texts(
            texts,
            "text",
            ["id"],
            "size bigint, digest binary, shingles array<bigint>",
            shingle_batch,
        )

    def _block_count(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / self.block_shingles
        )

    def _all_tiles(self, members: DataFrame, save: SaveFn) -> DataFrame:
        """Hash a cluster's ``stray`` and other sets into separate blocks, and pair each ``stray`` block with every block."""
        block_counts = members.groupBy("cluster").agg(
            self._block_count(F.col("stray")).alias("strays"),
            self._block_count(~F.col("stray")).alias("others"),
        )
        block_expr = "CASE WHEN stray THEN pmod(xxhash64(id), strays) ELSE strays + pmod(xxhash64(id), others) END"
        paired_block_expr = (
            "explode(sequence(0, strays - 1 + CASE WHEN stray THEN others ELSE 0 END))"
        )
        assignments = members.join(save(block_counts.filter("strays > 0")), "cluster")
        assignments = assignments.selectExpr(
            "cluster",
            "id",
            "label",
            f"{block_expr} AS block",
            f"{paired_block_expr} AS met",
        )
        tile_exprs = (
            "cluster",
            "least(block, met) AS row",
            "greatest(block, met) AS column",
        )
        return assignments.selectExpr(
            *tile_exprs, "id", "label", "block <= met AS probes"
        )

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        """Find the similar pairs in each tile. With ``spanning``, return only enough to preserve connectivity."""
        threshold = self._share

        def find_tile_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            probes = tile["probes"].to_numpy()
            shingles, offsets = from_lists(tile["shingles"])
            matches = [np.empty((3, 0), np.int64)]
            if tile["row"][0] == tile["column"][0] or 0 < probes.sum() < len(probes):
                labels = tile["label"].to_numpy() if spanning else None
                hits = find_similar_sets(shingles, offsets, probes, threshold, labels)
                matches += [np.broadcast_arrays(*hit) for hit in hits]
            (sources, targets, overlaps), sizes = np.concatenate(
                matches, axis=1
            ), np.diff(offsets)
            left, right = np.sort([ids[sources], ids[targets]], axis=0)
            similarity = overlaps / (sizes[sources] + sizes[targets] - overlaps)
            return pa.table(
                {"left_id": left, "right_id": right, "similarity": similarity}
            )

        tiles_with_shingles = tiles.join(sets.select("id", "shingles"), "id")
        return map_groups(
            tiles_with_shingles,
            _TILE_KEYS,
            find_tile_links,
            "left_id bigint, right_id bigint, similarity double",
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so shingles never cross into the next one and a short text still gets a full shingle.
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    shingles = np.zeros_like(hashes)
    for shift in range(width):
        shingles = mix_hashes(shingles + np.roll(hashes, -shift))
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
        for row in sorted_shingles
    ]


def _build_overlapping_blocks(clusters: DataFrame) -> DataFrame:
    """Pair each block with itself as a tile. Multi-block clusters are hash-partitioned twice so that blocks overlap."""
    salted = clusters.selectExpr(
        "*", "explode(sequence(0, least(blocks - 1, 1))) AS deal"
    )
    block_expr = "deal * blocks + pmod(xxhash64(deal, id), blocks)"
    return salted.selectExpr(
        "cluster",
        f"{block_expr} AS row",
        f"{block_expr} AS column",
        "id",
        "id AS label",
        "true AS probes",
    )


def _flag_minority_groups(
    clusters: DataFrame, components: DataFrame, save: SaveFn
) -> DataFrame:
    """Label sets with their current component, and flag those outside their cluster's largest component as ``stray``."""
    labelled = clusters.join(components.toDF("id", "component"), "id", "left")
    labelled = save(
        labelled.select(
            "cluster", "id", "weight", F.coalesce("component", "id").alias("label")
        )
    )
    weights = labelled.groupBy("cluster", "label").agg(F.sum("weight").alias("weight"))
    largest = save(
        weights.groupBy("cluster").agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest")
        )
    )
    return labelled.join(largest, "cluster").selectExpr(
        "*", "label != largest AS stray"
    )

"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus and advertisements. Each stop word is an anchor that forms a
signature together with the chain of content words following it. A document's fingerprint is the set of its
signatures, and documents are compared by the Jaccard similarity of their fingerprints.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.arrays import let, tokenize_lowercase, with_column_no_pushdown
from arrivalcast.llm.tables import SaveFn, saved, workspace

# Articles, forms of "to be", conjunctions and the most common prepositions in English, French, German and Spanish.
STOP_WORDS = (
    "a an the this that is are was were be and of to in for with "
    "le la les un une des du est sont et de dans pour avec "
    "der die das den dem ein eine ist sind und von zu mit für "
    "el los las una es son y del en por para con"
).split()

# Tolerance for floating-point error in the pruning bounds. The actual similarity still determines each match.
_EPSILON = 1e-9


class Matches(NamedTuple):
    """Groups of identical fingerprints and the near-duplicate pairs among those groups.

    ``members`` maps each key to its ``class_id``, the smallest key with the same fingerprint.
    ``pairs`` holds the ``left_id``, ``right_id`` and ``likeness`` of each pair that meets the similarity threshold.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Returns null without comparing the sets if their sizes alone rule out reaching ``min_similarity``.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    similarity = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(max_size == 0, 1.0).when(
        min_size >= min_similarity * max_size - _EPSILON, similarity
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detector based on spot signatures.

    A chain has ``chain_length`` content words spaced ``distance`` apart, not counting stop words. Only the last of
    several consecutive anchors is used. If a text yields no signatures, such as a list or prose in another language,
    every word is treated as an anchor. Case and punctuation are ignored, and texts are not truncated. Texts that
    are null, empty or contain no words get an empty fingerprint.
    """

    anchors: Sequence[str] = tuple(STOP_WORDS)
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.8

    def __post_init__(self):
        if min(self.chain_length, self.distance) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "chains need a length and a distance, and the threshold must be above 0 and at most 1"
            )

    def fingerprint(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output`` with each row's sorted 64-bit signature hashes. Rows are otherwise unchanged."""
        tokens = tokenize_lowercase(F.col(quoted(text)).cast("string"))
        return with_column_no_pushdown(docs, output, let(tokens, self._signatures))

    def length_partition(self, fingerprint: Column) -> Column:
        """Return the length bucket. Buckets grow by 1 / threshold, so matches fall in the same or adjacent ones."""
        return F.floor(
            F.log(F.greatest(F.size(fingerprint), F.lit(1)))
            / (1e-6 - math.log(self.threshold))
        )

    def alike(self, left: Column, right: Column) -> Column:
        """Return whether two fingerprints meet the similarity threshold."""
        similar_size = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        return similar_size & F.coalesce(
            jaccard_similarity(left, right, self.threshold) >= self.threshold,
            F.lit(False),
        )

    def matches(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> Matches:
        """Group identical fingerprints and find all pairs of distinct fingerprints that meet the threshold.

        Rows are deduplicated by key, keeping the longest fingerprint. Rows with a null key are dropped, and an empty
        fingerprint matches nothing. Join inputs are materialized so that adaptive query execution can split
        partitions skewed by a frequent signature or fingerprint.
        """
        df = docs.select(
            F.col(quoted(key)).alias("id"), F.col(quoted(text)).alias("text")
        ).filter("id IS NOT NULL")
        longest = F.max(
            F.struct(F.size("fingerprint").alias("size"), "fingerprint")
        ).alias("longest")
        fingerprints = (
            self.fingerprint(df).groupBy("id").agg(longest).select("id", "longest.*")
        )
        with workspace(docs.sparkSession) as save:
            fingerprints = save(
                fingerprints.withColumn(
                    "digest", F.md5(fingerprint_to_hex(F.col("fingerprint")))
                )
            )
            classes = save(
                fingerprints.filter("size > 0")
                .groupBy("digest")
                .agg(F.min("id").alias("class_id"))
            )
            members = fingerprints.join(classes, "digest", "left").select(
                "id", F.coalesce("class_id", "id")
            )
            deduped = save(
                fingerprints.join(
                    classes.select(F.col("class_id").alias("id")), "id", "semi"
                )
            )
            pairs = self._candidates(deduped, save)
            for side in ("left", "right"):
                pairs = pairs.join(
                    deduped.select("id", "fingerprint").toDF(f"{side}_id", side),
                    f"{side}_id",
                )
            pairs = pairs.select(
                "left_id",
                "right_id",
                jaccard_similarity(F.col("left"), F.col("right")).alias("likeness"),
            )
            pairs = pairs.filter(F.col("likeness") >= self.threshold)
            return Matches(saved(members.toDF(key, "class_id")), saved(pairs))

    def _signatures(self, tokens: Column) -> Column:
        all_positions = F.transform(tokens, lambda _, i: i)

        def hash_chains(positions: Column, is_anchored) -> Column:
            def hash_chain(position: Column, index: Column) -> Column:
                chain_indices = (
                    index + step * self.distance - 1
                    for step in range(1, self.chain_length + 1)
                )
                chain = (F.get(tokens, F.get(positions, i)) for i in chain_indices)
                return F.when(
                    is_anchored(positions, position, index),
                    F.xxhash64(F.get(tokens, position - 1), *chain),
                )

            return F.sort_array(
                F.array_distinct(F.array_compact(F.transform(positions, hash_chain)))
            )

        def follows_anchor(
            positions: Column, position: Column, index: Column
        ) -> Column:
            return position > F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))

        content_positions = F.filter(
            all_positions, lambda i: ~tokens[i].isin(*self.anchors)
        )
        return let(
            let(
                content_positions,
                lambda positions: hash_chains(positions, follows_anchor),
            ),
            lambda sigs: F.when(F.size(sigs) > 0, sigs).otherwise(
                let(all_positions, lambda p: hash_chains(p, _always_true))
            ),
        )

    def _candidates(self, fingerprints: DataFrame, save: SaveFn) -> DataFrame:
        """Generate candidate pairs by prefix filtering, using one inverted index per length bucket.

        Signatures are ordered from rare to common, and a pair is found through its rarest shared signature. Both
        sets need enough remaining signatures to meet the threshold, so only each set's prefix is indexed or probed.
        Each set probes the smaller sets in its own bucket and the previous one.
        """
        threshold = self.threshold
        partition = self.length_partition(F.col("fingerprint")).alias("partition")
        postings = fingerprints.select(
            "id", "size", partition, F.explode("fingerprint").alias("signature")
        )
        shared = postings.join(
            save(postings.groupBy("signature").count().filter("count > 1")), "signature"
        )
        remaining = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "signature")
        )
        prefixes = save(
            shared.withColumn("rest", remaining).filter(
                F.col("rest") >= threshold * F.col("size") - _EPSILON
            )
        )
        index = prefixes.filter(
            F.col("rest") >= 2 * threshold / (1 + threshold) * F.col("size") - _EPSILON
        )
        probes = prefixes.withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") - 1))
        )
        pairs = index.alias("a").join(probes.alias("b"), ["signature", "partition"])
        pairs = pairs.filter("a.size < b.size OR a.size = b.size AND a.id < b.id")
        pairs = pairs.filter(
            F.expr("least(a.rest, b.rest)")
            >= F.expr("a.size + b.size") * (threshold / (1 + threshold)) - _EPSILON
        )
        return pairs.selectExpr(
            "least(a.id, b.id) AS left_id", "greatest(a.id, b.id) AS right_id"
        ).distinct()


def _always_true(*_: Column) -> Column:
    return F.lit(True)

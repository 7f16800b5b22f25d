"""Near-duplicate detection: connected components of documents whose shingle sets have a high Jaccard similarity.

Documents whose HyperMinHash sketches match in a band share an LSH bucket. Every pair in a bucket must either end
up in the same component or be ruled out, but a skewed bucket can hold a third of the corpus. The search therefore
avoids enumerating candidate pairs:

1. Deduplicate identical shingle sets, keeping the smallest ``doc_id`` as the representative.
2. Compare each document with one leader, the most central document in its buckets. This merges a large cluster
   in linear time, and repeats as long as it keeps shrinking the oversized buckets.
3. In buckets that still span several components, prune documents with too many unique shingles to reach the
   threshold with any other document. This clears buckets caused only by shared boilerplate.
4. Split the remainder into tiles of bounded size and compare documents from different components. A bucket's
   largest component is never compared with itself, and a tile emits only edges that merge two components.

Each comparison first filters on the sketch estimate, then verifies the match on the full shingle sets.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.llm import hyperminhash
from airstats.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    slice_text_batches,
)
from airstats.llm.classes import link_to_component_min
from airstats.llm.corpus import (
    attach,
    materialise_and_clean_up,
    materialise,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
    get_document_texts,
)
from airstats.llm.hyperminhash import BUCKETS
from airstats.llm.shingles import Sets, hashed_shingles, numbered_shingles
from airstats.operators.joins import lookup_join
from airstats.workspace import Stored

# Run another leader round only if the last one cut the `crowding` metric below this fraction of its previous value.
_PROGRESS_RATIO = 0.5


@dataclass(frozen=True)
class Likeness:
    """Match criteria and sizing parameters for the near-duplicate search.

    ``miss_rate`` is the probability that two documents exactly at the ``threshold`` share no bucket. It drops
    sharply above the threshold. A tile holds two blocks of about ``block_shingles`` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
            )

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the ``intersection`` and ``union`` sizes meet the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def _compute_sketches(batches: Batches, rule: Likeness) -> Batches:
    band_width = hyperminhash.choose_band_width(rule.threshold, rule.miss_rate)
    for batch in slice_text_batches(batches):
        sets = hashed_shingles(batch["text"], rule.shingle_words)
        registers = hyperminhash.compute_registers(sets)
        keys = hyperminhash.band_keys(registers, band_width)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    hashlib.sha256(sets[row]).digest() for row in range(len(batch))
                ],
                "registers": to_binary_array(registers.ravel(), row_offsets * BUCKETS),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * keys.shape[1], keys.ravel()
                ),
            }
        )


class _IntersectionCounter:
    """Computes exact intersection sizes between the shingle sets in one tile."""

    def __init__(self, sets: Sets):
        self._sets, self.sizes = sets, sets.sizes
        self._marks = np.zeros(sets.values.max() + 1, bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        self._marks[self._sets[row]] = True
        hits = self._marks[
            self._sets.values[
                concat_ranges(self._sets.ends[other_rows], self.sizes[other_rows])
            ]
        ]
        self._marks[self._sets[row]] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[other_rows])[:-1], dtype=np.int64
        )


def _find_tile_edges(tile: pa.Table, rule: Likeness) -> pa.Table:
    """Find edges between a tile's left and right (``guest``) rows, or within the left side if the right is empty."""
    ids, components, is_right = (
        tile[name].to_numpy().copy() for name in ("doc_id", "component", "guest")
    )
    left_rows = np.flatnonzero(~is_right)
    right_rows = np.flatnonzero(is_right) if is_right.any() else None
    registers = (
        get_bytes_and_offsets(tile["registers"].combine_chunks())[0]
        .view("<u2")
        .reshape(-1, BUCKETS)
    )
    probs = hyperminhash.leading_zero_probabilities(tile["n_shingles"].to_numpy())
    min_estimate = hyperminhash.jaccard_lower_bound(rule.threshold)
    counter = None
    edges = []
    for i, left in enumerate(left_rows):
        candidates = left_rows[i + 1 :] if right_rows is None else right_rows
        candidates = candidates[components[candidates] != components[left]]
        candidates = candidates[
            hyperminhash.estimate_jaccard(registers, probs, left, candidates)
            >= min_estimate
        ]
        if not len(candidates):
            continue
        counter = counter or _IntersectionCounter(
            numbered_shingles(tile["text"].combine_chunks(), rule.shingle_words)
        )
        overlap = counter.between(left, candidates)
        for right in candidates[
            rule.reached(
                overlap, counter.sizes[left] + counter.sizes[candidates] - overlap
            )
        ]:
            if components[right] != components[left]:
                components[components == components[right]] = components[left]
                edges.append((ids[left], ids[right]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "target"]
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _get_bucket_members(sketches: DataFrame) -> Stored:
    """Return one row per (bucket, document), excluding single-document buckets."""
    exploded = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        exploded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") > 1)
    )
    centrality = (
        F.sum("documents").over(Window.partitionBy("doc_id")).alias("centrality")
    )
    members = lookup_join(exploded, materialise(shared_buckets), ["bucket"])
    return materialise(members.select("bucket", "doc_id", "n_shingles", centrality))


def _candidates(texts: DataFrame, sketches: DataFrame, members: Stored) -> DataFrame:
    """Materialise the texts and registers of ``members`` so that later steps avoid a full corpus scan."""
    ids = materialise(members.frame.select("doc_id").distinct())
    registers = semi_join_ids(sketches.select("doc_id", "n_shingles", "registers"), ids)
    return materialise(semi_join_ids(texts, ids).join(registers, "doc_id")).frame


class _SimilaritySearch:
    """Incrementally builds the connected components of the candidates' similarity graph.

    Each step operates on *members*: one row per (bucket, document), with its ``n_shingles`` and ``component``.
    """

    def __init__(self, candidates: DataFrame, rule: Likeness):
        self._candidates, self._rule = candidates, rule
        self._stars: Stored | None = None

    def run(self, members: Stored) -> None:
        """Resolve all buckets: run leader rounds, prune, then compare the remaining pairs."""
        pending = members.frame.withColumn("component", F.col("doc_id"))
        pending_count = members.rows
        while members.rows:
            self._compare(self._seats_with_leaders(pending))
            previous_count = pending_count
            members = self._unsettled(members.frame)
            pending = members.frame.filter(self._crowded_outsider())
            pending_count = members.metrics["crowding"]
            if not 0 < pending_count < _PROGRESS_RATIO * previous_count:
                break
        if members.rows:
            members = self._unsettled(self._able_to_link(members.frame))
        if members.rows:
            self._compare(self._seats_with_everyone(members.frame))

    def _weight(self) -> Column:
        """Return a document's size in a tile, capped at one block because documents cannot be split."""
        return F.least(F.col("n_shingles") + BUCKETS, F.lit(self._rule.block_shingles))

    def _crowded_outsider(self) -> Column:
        return (F.col("component") != F.col("main")) & (
            F.col("other_weight") > self._rule.block_shingles
        )

    def _unsettled(self, members: DataFrame) -> Stored:
        """Return members of multi-component buckets, with each bucket's largest (``main``) component and weights."""
        labelled = self.with_components(
            members.select("bucket", "doc_id", "n_shingles", "centrality")
        )
        component_stats = labelled.groupBy("bucket", "component").agg(
            F.sum(self._weight()).alias("weight"), F.min("n_shingles").alias("smallest")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max_by("component", F.struct("weight", "component")).alias("main"),
            F.max("weight").alias("main_weight"),
            (F.sum("weight") - F.max("weight")).alias("other_weight"),
            F.min("smallest").alias("smallest"),
        )
        with materialise(bucket_stats.filter(F.col("other_weight") > 0)) as unresolved:
            return materialise(
                lookup_join(labelled, unresolved, ["bucket"]),
                crowding=F.count_if(self._crowded_outsider()),
            )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep members that would match their bucket's smallest set if it held all their non-unique shingles."""
        width = self._rule.shingle_words

        def explode_shingles(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                sets = hashed_shingles(batch["text"], width)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes)
                yield pa.record_batch(
                    {"shingle": sets.values.view(np.int64), "holder": doc_ids}
                )

        texts = semi_join_ids(
            self._candidates.select("doc_id", "text"),
            materialise(members.select("doc_id").distinct()),
        )
        unique_counts = (
            texts.mapInArrow(explode_shingles, "shingle long, holder long")
            .groupBy("shingle")
            .agg(F.min("holder").alias("doc_id"), F.max("holder").alias("last"))
            .filter(F.col("doc_id") == F.col("last"))
            .groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("private"))
        )
        num_unique = F.coalesce("private", F.lit(0))
        num_shared = F.col("n_shingles") - num_unique
        with_counts = attach(members, materialise(unique_counts), how="left")
        return with_counts.filter(
            self._rule.reached(
                num_shared, num_unique + F.greatest(num_shared, "smallest")
            )
        )

    def _seats_with_leaders(self, members: DataFrame) -> DataFrame:
        """Build tile assignments that pair each leader with each block of its followers."""
        rank = F.struct("centrality", "doc_id", "component")
        leaders = materialise(
            members.groupBy("bucket").agg(F.max(rank).alias("leader"))
        )
        followers = materialise(
            lookup_join(members, leaders, ["bucket"])
            .filter(F.col("leader.component") != F.col("component"))
            .groupBy("doc_id", "component", "n_shingles")
            .agg(F.max("leader").alias("leader"))
            .withColumn("group", F.col("leader.doc_id"))
        ).frame
        num_blocks = F.ceil(F.sum(self._weight()) / self._rule.block_shingles).alias(
            "blocks"
        )
        groups = materialise(
            followers.groupBy("group").agg(
                F.max("leader.component").alias("leading"), num_blocks
            )
        )
        follower_rows = lookup_join(followers, groups, ["group"]).select(
            "doc_id",
            "component",
            "group",
            _assign_block("blocks").alias("block"),
            F.lit(True).alias("guest"),
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        leader_rows = groups.frame.select(
            F.col("group").alias("doc_id"), "leading", "group", block_ids, F.lit(False)
        )
        return follower_rows.union(leader_rows).withColumn(
            "other_block", F.col("block")
        )

    def _seats_with_everyone(self, members: DataFrame) -> DataFrame:
        """Build tile assignments that pair each non-main block with every block in its bucket.

        A small bucket becomes a single tile.
        """
        block_size = self._rule.block_shingles
        is_large = F.col("main_weight") + F.col("other_weight") > block_size
        other_blocks = F.ceil(F.col("other_weight") / block_size)
        main_blocks = F.when(is_large, F.ceil(F.col("main_weight") / block_size))
        in_main = is_large & (F.col("component") == F.col("main"))
        block_id = F.when(in_main, other_blocks + _assign_block(main_blocks)).otherwise(
            _assign_block(other_blocks)
        )
        num_tiles = F.when(is_large & ~in_main, other_blocks + main_blocks).otherwise(
            other_blocks
        )
        block_pairs = members.select(
            "*",
            block_id.alias("own"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("met"),
        )
        return block_pairs.select(
            "doc_id",
            "component",
            F.col("bucket").alias("group"),
            F.least("own", "met").alias("block"),
            F.greatest("own", "met").alias("other_block"),
            (F.col("own") > F.col("met")).alias("guest"),
        )

    def _compare(self, assignments: DataFrame) -> None:
        """Join sketches and texts to the tile assignments, then merge the verified edges into the components."""
        rule = self._rule
        with materialise(assignments) as stored:
            tiles = attach(self._candidates, stored).groupBy(
                "group", "block", "other_block"
            )
            edges = materialise(
                tiles.applyInArrow(
                    lambda tile: _find_tile_edges(tile, rule), "node long, target long"
                )
            )
        if edges.rows:
            edge_tables = [edges, *filter(None, [self._stars])]
            all_edges = reduce(DataFrame.union, (table.frame for table in edge_tables))
            self._stars = link_to_component_min(
                all_edges, sum(table.rows for table in edge_tables)
            )

    def with_components(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``component``: the smallest document id reachable from ``key`` through the edges found so far."""
        if self._stars is None:
            return df.withColumn("component", F.col(key))
        components = self._stars.reduced_to(self._stars.frame.toDF(key, "component"))
        # Other join keys can be skewed, since many documents can reference one id, but doc_id is never a hot key.
        join_fn = attach if key == "doc_id" else lookup_join
        return join_fn(df, components, [key], "left").withColumn(
            "component", F.coalesce("component", key)
        )


def _find_duplicate_sets(sketches: DataFrame) -> Stored:
    """Map each duplicate's ``doc_id`` to ``first``, the smallest id with an identical shingle set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    representatives = materialise(
        digest_groups.filter(F.col("first") != F.col("last")).drop("last")
    )
    joined = lookup_join(
        sketches.select("doc_id", "digest"), representatives, ["digest"]
    )
    return materialise(
        joined.filter(F.col("doc_id") != F.col("first")).select("doc_id", "first")
    )


def _cluster_documents(texts: DataFrame, rule: Likeness) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, registers binary, buckets array<long>"
    sketches = materialise(
        texts.mapInArrow(partial(_compute_sketches, rule=rule), schema)
    ).frame
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    duplicates = _find_duplicate_sets(non_empty)
    members = _get_bucket_members(anti_join_ids(non_empty, duplicates))
    search = _SimilaritySearch(_candidates(texts, sketches, members), rule)
    search.run(members)

    all_documents = attach(
        sketches.select("doc_id", "n_shingles"), duplicates, how="left"
    )
    labelled = search.with_components(
        all_documents.withColumn("first", F.coalesce("first", "doc_id")), "first"
    )
    return labelled.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def find_near_duplicates(
    documents: DataFrame, rule: Likeness = Likeness()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the distinct shingles
    of its full text; a text shorter than one shingle yields a single shingle of all its words.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is marked ``kept``.

    Null or blank texts have no shingles and never match. Rows with a null ``doc_id`` are dropped and the rest
    are deduplicated by ``doc_id``. Other columns are ignored. Empty input returns an empty result.
    """
    components = materialise_and_clean_up(
        lambda: _cluster_documents(get_document_texts(documents), rule)
    ).frame
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(documents: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_near_duplicates` keeps, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicates = find_near_duplicates(documents, rule).filter(~F.col("kept"))
    return anti_join_ids(documents, materialise(duplicates.select("doc_id")))

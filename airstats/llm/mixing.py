"""Resample sources to target weights using hash thresholds, without sorting documents.

Each document gets a deterministic hash. A source contributes as many full passes as fit in its target, plus one
extra copy of each document whose hash is below a threshold. The threshold comes from a histogram of sizes by
hash prefix. Only the bucket containing the target is refined into smaller buckets, until it holds a single
document. Sampling is then a per-row filter, so the texts need no shuffle. Samples with the same seed are nested:
a larger target yields a superset of a smaller one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.llm.corpus import attach, materialise, deduplicate_by_id, word_count
from airstats.operators.joins import lookup_join
from airstats.workspace import Stored

_HASH_BITS = 60
_BUCKET_BITS = 10


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a weight column for :func:`plan_mix` from a mapping of source names to weights."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last, for :func:`plan_mix`."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ) % len(weights)
    return F.array(*(F.lit(float(weight)) for weight in weights))[weight_index]


def compute_source_targets(
    sources: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to a table with one row per source and its ``source_size``.

    Uses water-filling: after capping sources and redistributing the excess, all uncapped sources share the same
    level (size per unit weight). Sources reach their caps in order of cap per unit weight. Treating each prefix
    of that order as capped gives a candidate level, and the true level is the maximum of these.
    """
    weighted = sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_copies)
    ).otherwise(0.0)
    global_window = Window.partitionBy()
    cap_window = global_window.orderBy(F.try_divide(cap, "weight"), "source")
    capped_size = F.coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    uncapped_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(global_window) * float(share)
    levels = weighted.withColumn(
        "level",
        F.coalesce(F.try_divide(budget - capped_size, uncapped_weight), F.lit(0.0)),
    )
    target = F.least(cap, F.max("level").over(global_window) * F.col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def _compute_hash_thresholds(doc_sizes: DataFrame, targets: Stored) -> Stored:
    """Find each source's hash ``threshold`` below which the total size is closest to its remainder (``rest``)."""
    boundary = targets.reduced_to(
        targets.frame.select(
            "source_key", "rest", F.lit(0).cast("long").alias("prefix")
        )
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            lookup_join(doc_sizes.filter(F.col("size") > 0), boundary, ["source_key"])
            .filter(F.shiftright("hash", shift + _BUCKET_BITS) == F.col("prefix"))
            .groupBy("source_key", "rest", F.shiftright("hash", shift).alias("prefix"))
            .agg(
                F.sum("size").alias("bucket_size"), F.count(F.lit(1)).alias("documents")
            )
        )
        preceding_size = F.sum("bucket_size").over(
            Window.partitionBy("source_key").orderBy("prefix")
        ) - F.col("bucket_size")
        remainders = histogram.withColumn("rest", F.col("rest") - preceding_size)
        target_buckets = remainders.filter(
            F.col("rest").between(0, F.col("bucket_size") - 1)
        )
        boundary = materialise(
            target_buckets, crowded=F.count_if(F.col("documents") > 1)
        )
        if not boundary.metrics["crowded"]:
            break
    include_boundary = (2 * F.col("rest") >= F.col("bucket_size")).cast("long")
    threshold = F.shiftleft(F.col("prefix") + include_boundary, shift)
    return boundary.reduced_to(
        boundary.frame.select("source_key", threshold.alias("threshold"))
    )


def _with_sampling_hash(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's sampling ``hash`` and a null-safe join key, ``source_key``."""
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - _HASH_BITS
    )
    return rows.withColumns({"source_key": source_key, "hash": sampling_hash})


def _materialise_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    """Materialise ``doc_id, source, size`` so that the histograms do not rescan the texts."""
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    source = F.col("source").cast("string").alias("source")
    return materialise(documents.select("doc_id", source, size.alias("size"))).frame


def _build_sampling_rules(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> Stored:
    """Compute the full ``passes`` that fit in each source's ``target``, and the ``threshold`` for a partial pass."""
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative and max_copies must be at least 1")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    target_size = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    targets = materialise(
        compute_source_targets(sources, weight, share, max_copies)
        .withColumns(
            {
                "passes": F.call_function("div", target_size, divisor),
                "rest": target_size % divisor,
            }
        )
        .drop("source")
    )
    return targets.reduced_to(
        attach(
            targets.frame,
            _compute_hash_thresholds(doc_sizes, targets),
            ["source_key"],
            "left",
        )
    )


def _with_copy_counts(hashed_rows: DataFrame, rules: Stored) -> DataFrame:
    copies = F.col("passes") + (F.col("hash") < F.coalesce("threshold", F.lit(0))).cast(
        "long"
    )
    return lookup_join(
        hashed_rows, rules, ["source_key"], spread_by=["hash"]
    ).withColumn("copies", copies.cast("int"))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, returning ``doc_id, source, size, source_size, target, copies``.

    A budget of ``share`` times the corpus size is allocated across sources by ``weight``. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed by weight. A source misses its target
    by at most half a document. ``size`` defaults to the word count of the full text.

    A null source is treated as a separate source, and null text has size 0. Sources with zero size or without a
    positive weight contribute nothing. Rows with a null ``doc_id`` are dropped, duplicate IDs count once, and
    identical texts are sampled independently. Other columns are ignored. Empty input produces empty output.
    """
    doc_sizes = _with_sampling_hash(
        deduplicate_by_id(_materialise_sizes(documents, size)), seed
    )
    plan = _with_copy_counts(
        doc_sizes, _build_sampling_rules(doc_sizes, weight, share, max_copies)
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents`` to the copy counts given by :func:`plan_mix`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    rules = _build_sampling_rules(
        _with_sampling_hash(_materialise_sizes(documents, size), seed),
        weight,
        share,
        max_copies,
    )
    rows = _with_copy_counts(
        _with_sampling_hash(
            documents.select("doc_id", "source", F.struct("*").alias("row")), seed
        ),
        rules,
    )
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )

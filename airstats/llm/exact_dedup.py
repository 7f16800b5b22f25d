"""Exact deduplication by assigning IDs to blocks, using only DataFrame operations.

See Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and Arrays" (1972).
Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer ID (the ``name``
column). Adjacent IDs are paired and the pairs assigned IDs in the same way, until each document has a single ID.
Two documents get the same ID if and only if their bytes are equal. Hashes are used only for partitioning, never
for equality, so hash collisions cannot affect the result. The texts are shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.llm.corpus import (
    WHITESPACE_PATTERN,
    materialise,
    deduplicate_by_id,
    anti_join_ids,
    get_document_texts,
)
from airstats.operators.joins import lookup_join

BLOCK_BYTES = 2048

# An ID holds the index of a sorted run in its high bits and the value's rank within that run in its low bits.
_RUNS = 1 << 24
_RANK_BITS = 39

# A value is salted across several runs if its row count exceeds both 1 / _SALT_BUCKETS of all rows and
# _SLICE_ROWS. Fewer than _SALT_BUCKETS values can be that frequent, which bounds the broadcasts below.
_SALT_BUCKETS = 1 << 16
_SLICE_ROWS = 256


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def _route(value: Column) -> Column:
    return F.xxhash64(value)


def _find_skewed_keys(cells: DataFrame) -> DataFrame:
    """Return the skewed ``route`` keys and the number of salt buckets (``slices``) each one needs."""
    counts = cells.groupBy("route").agg(F.count(F.lit(1)).alias("cells"))
    rows_per_bucket = F.greatest(
        counts.select(F.sum("cells")).scalar() / _SALT_BUCKETS, F.lit(_SLICE_ROWS)
    )
    return counts.select(
        "route", F.ceil(F.col("cells") / rows_per_bucket).alias("slices")
    ).filter(F.col("slices") > 1)


def _assign_value_ids(cells: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with an ID (``name``) shared by all equal values and no others.

    Also returns the maximum ``width``. A skewed value first gets a separate ID in each run it is salted into. One
    representative row (``witness``) per run is then enough to map all of those IDs to the smallest one.
    """
    hashed = cells.withColumn("route", _route(F.col("value")))
    salt = F.pmod(F.xxhash64("owner", "position"), F.coalesce("slices", F.lit(1)))
    salted = hashed.join(
        F.broadcast(_find_skewed_keys(hashed)), "route", "left"
    ).withColumn("run", F.pmod(F.xxhash64("route", salt), F.lit(_RUNS)))
    run_window = Window.partitionBy("run").orderBy("value")
    is_representative = F.isnotnull("slices") & (
        F.rank().over(run_window) == F.row_number().over(run_window)
    )
    position_cols = ["owner", "position", "width"]
    ranked = materialise(
        salted.select(
            *position_cols,
            (F.shiftleft("run", _RANK_BITS) + F.dense_rank().over(run_window)).alias(
                "name"
            ),
            F.when(is_representative, F.col("value")).alias("witness"),
        ),
        widest=F.max("width"),
        witnesses=F.count("witness"),
    )
    value_ids = ranked.frame.drop("witness")
    if ranked.metrics["witnesses"]:
        min_id = F.min("name").over(Window.partitionBy("witness"))
        id_mapping = ranked.frame.filter(F.isnotnull("witness")).select(
            "name", min_id.alias("least")
        )
        value_ids = value_ids.join(F.broadcast(id_mapping), "name", "left").withColumn(
            "name", F.coalesce("least", "name")
        )
    return value_ids.select(*position_cols, "name"), ranked.metrics["widest"] or 1


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its ``value``, ``position`` and the document's block count (``width``)."""
    num_blocks = F.greatest(
        F.ceil(F.octet_length("content") / block_bytes), F.lit(1)
    ).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.substring("content", i * block_bytes + 1, block_bytes),
    )
    exploded_blocks = F.posexplode_outer(blocks).alias("position", "value")
    return contents.withColumn("width", num_blocks).select(
        "owner", "width", exploded_blocks
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one ``value``. An odd trailing ID is paired with null."""
    position = F.shiftright("position", 1)
    width = F.shiftright(F.col("width") + 1, 1)
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return value_ids.groupBy(
        "owner", position.alias("position"), width.alias("width")
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def assign_content_ids(
    contents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``level`` and ``name`` that identify the binary ``content`` of each unique ``owner``.

    A document exits the loop once it is reduced to a single ID, so the row count roughly halves at each level.
    """
    if block_bytes < 1:
        raise ValueError("a block must have at least one byte")
    cells = _split_into_blocks(contents, block_bytes)
    level_results = []
    while True:
        value_ids, max_width = _assign_value_ids(cells)
        level_results.append(
            value_ids.filter(F.col("width") == 1).select(
                "owner", F.lit(len(level_results)).alias("level"), "name"
            )
        )
        if max_width == 1:
            return reduce(DataFrame.union, level_results)
        cells = _pair_adjacent_ids(value_ids.filter(F.col("width") > 1))


def find_exact_duplicates(
    documents: DataFrame,
    ignore_white_space: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept`` for every document.

    Full texts are compared byte by byte, by default after removing all ASCII whitespace. Each group keeps the
    document whose original text has the most code points, with ties broken by the smallest ``doc_id``.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped and duplicate IDs count once.
    Other columns are ignored. Empty input produces empty output.
    """
    content = remove_whitespace(F.col("text")) if ignore_white_space else F.col("text")
    owner = F.struct((-F.length("text")).alias("shortness"), "doc_id").alias("owner")
    content_ids = assign_content_ids(
        get_document_texts(documents).select(
            owner, content.cast("binary").alias("content")
        ),
        block_bytes,
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.min("owner")["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    duplicate_groups = materialise(groups.filter(F.col("group_size") > 1))
    keep_id = F.coalesce("keep_id", "owner.doc_id")
    return lookup_join(content_ids, duplicate_groups, ["level", "name"], "left").select(
        "owner.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("owner.doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, ignore_white_space: bool = True
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`find_exact_duplicates` keeps, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicates = find_exact_duplicates(documents, ignore_white_space).filter(
        ~F.col("kept")
    )
    return anti_join_ids(documents, materialise(duplicates.select("doc_id")))

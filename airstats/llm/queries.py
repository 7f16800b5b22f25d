"""Queries that run the corpus operators with production parameters on the tables in a directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``NAME.parquet``. Queries
return reports with one row per document, chunk or sequence, with checksums in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.llm.corpus import get_document_texts
from airstats.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from airstats.llm.line_dedup import remove_repeated_lines
from airstats.llm.mixing import plan_mix, round_robin_weights
from airstats.llm.near_dedup import Likeness, find_near_duplicates
from airstats.llm.neighbours import nearest_neighbours
from airstats.llm.packing import pack_chunks, tokenize_into_chunks
from airstats.llm.sharding import assign_shards, rendezvous_shard
from airstats.llm.tokens import TokenFormat, resolve_tokenizer_path
from airstats.llm.toxicity import ToxicityClassifier, score_toxicity, train_toxicity
from airstats.llm.training_order import read_training_shards, write_training_shards
from airstats.llm.warc import parse_page_id, read_archives, write_archives
from airstats.workspace import make_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
SEQUENCE_TOKENS = 2048
SHARDS = 16
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document results of removing long lines shared by five or more documents from all but the newest."""
    documents = read_corpus_table(spark, sf_dir)
    cleaned = remove_repeated_lines(
        documents, min_chars=40, min_documents=5, newest_first=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which member is kept."""
    documents = read_corpus_table(spark, sf_dir)
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(documents).join(
        get_document_texts(documents).select("doc_id", digest), "doc_id"
    )


def rendezvous_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's assignment across 16 equally weighted shards, and its shard after adding a 17th."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = read_corpus_table(spark, sf_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(records.withColumn("law", F.lit("key")), [1.0] * SHARDS)
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix 1.5 times the corpus size, with at most two copies each."""
    plan = plan_mix(
        read_corpus_table(spark, sf_dir),
        round_robin_weights(MIX_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_COPIES,
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into 2048-token sequences and report each chunk's position and token id checksum."""
    token_format = TokenFormat(
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=0, match_special=True
    )
    chunks = tokenize_into_chunks(documents, token_format, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, splitting only those that exceed that length."""
    return packing_report(read_corpus_table(spark, sf_dir))


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards of 16-bit token ids in training order, then read back every slot."""
    output_dir = make_scratch_path(spark, "training-shards")
    token_format = TokenFormat(
        resolve_tokenizer_path(TOKENIZER), END_OF_TEXT_ID, id_bytes=2
    )
    write_training_shards(
        read_corpus_table(spark, sf_dir), output_dir, token_format, SEQUENCE_TOKENS
    )
    return (
        read_training_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose ``vec_id`` is a multiple of 20."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), count=20
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, then read back every record."""
    output_dir = make_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, sf_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    return read_archives(spark, output_dir, payloads=False).records.select(
        parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir), Likeness(threshold=0.85, shingle_words=5)
    )


def held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_classifier(documents: DataFrame, sf_dir: str) -> ToxicityClassifier:
    """Train a classifier on ``documents`` using the labels in ``sf_dir``, excluding the holdout split."""
    return train_toxicity(
        documents,
        read_corpus_table(documents.sparkSession, sf_dir, "labels").filter(~held_out()),
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted label, and whether it is in the holdout split."""
    documents = read_corpus_table(spark, sf_dir)
    scores = score_toxicity(documents, toxicity_classifier(documents, sf_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )

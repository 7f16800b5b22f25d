"""The corpus operators as commands. Each reads ``--input`` and writes a new ``--output``, mostly as Parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airstats import cli
from airstats.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    sharding,
    toxicity,
    warc,
)
from airstats.llm.corpus import deduplicate_by_id
from airstats.llm.tokens import TokenFormat
from airstats.llm.training_order import write_training_shards


def _drop_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove the lines that many documents repeat."""
    documents = spark.read.parquet(args.input)
    cleaned = line_dedup.remove_repeated_lines(
        documents, args.min_chars, args.min_documents
    ).select("doc_id", "text")
    deduplicate_by_id(documents).drop("text").join(cleaned, "doc_id").write.parquet(
        args.output
    )


def _drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the documents that differ only in white space."""
    exact_dedup.drop_exact_duplicates(spark.read.parquet(args.input)).write.parquet(
        args.output
    )


def _drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep the first document of each class of near duplicates."""
    rule = near_dedup.Likeness(args.similarity, args.shingle_words)
    near_dedup.drop_near_copies(spark.read.parquet(args.input), rule).write.parquet(
        args.output
    )


def _train_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity classifier, with or without labels, and save it as a JSON file."""
    labels = spark.read.parquet(args.labels) if args.labels else None
    toxicity.train_toxicity(spark.read.parquet(args.input), labels).save(
        spark, args.output
    )


def _drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Remove the documents that a saved classifier finds toxic."""
    classifier = toxicity.ToxicityClassifier.load(spark, args.model)
    toxicity.drop_toxic(
        spark.read.parquet(args.input), classifier, args.threshold
    ).write.parquet(args.output)


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Thin out and repeat documents until the sources have their weights."""
    weights = {
        source: float(weight)
        for source, _, weight in (text.rpartition("=") for text in args.weight)
    }
    weight = mixing.weights_by_name(weights, args.default_weight)
    mixed = mixing.mix_sources(
        spark.read.parquet(args.input),
        weight,
        args.share,
        args.max_copies,
        seed=args.seed,
    )
    mixed.write.parquet(args.output)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Pack whole documents into sequences of token ids."""
    pieces = packing.tokenize_into_chunks(
        spark.read.parquet(args.input), _token_format(args), args.length
    )
    packing.assemble_sequences(packing.pack_chunks(pieces, args.length)).write.parquet(
        args.output
    )


def _order(spark: SparkSession, args: Namespace) -> None:
    """Write all tokens as binary shards in training order."""
    write_training_shards(
        spark.read.parquet(args.input),
        args.output,
        _token_format(args),
        args.length,
        seed=args.seed,
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Divide documents into shards that stay the same as far as possible when their number changes."""
    sharding.write_shards(
        spark.read.parquet(args.input), args.output, [1.0] * args.shards
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find the nearest embeddings of those that a condition selects."""
    vectors = spark.read.parquet(args.input)
    neighbours.nearest_neighbours(
        vectors, vectors.filter(F.expr(args.where)), args.count
    ).write.parquet(args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write web pages as WARC files."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Read a folder of WARC files, damaged or not, into the tables records and gaps."""
    found = warc.read_archives(spark, args.input)
    found.records.write.parquet(f"{args.output}/records")
    found.gaps.write.parquet(f"{args.output}/gaps")


def _token_format(args: Namespace) -> TokenFormat:
    return TokenFormat(args.tokenizer, args.end_id, args.id_bytes)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. A parsed command carries its function as ``run``."""
    parser = ArgumentParser(
        prog="python -m airstats.llm", description="Prepare text corpora for training."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], **options: object
    ) -> ArgumentParser:
        """Add a command. An option is given by its default, or by its type if it is required."""
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name, given in {"input": str, "output": str, **options}.items():
            optional = {
                "type": type(given),
                "default": given,
                "help": "default: %(default)r",
            }
            settings = (
                {"type": given, "required": True}
                if isinstance(given, type)
                else optional
            )
            added.add_argument(f"--{name.replace('_', '-')}", **settings)
        return added

    tokens = {"tokenizer": str, "end_id": int, "id_bytes": 4, "length": 2048}
    command(_drop_lines, min_chars=40, min_documents=5)
    command(_drop_copies)
    command(_drop_near_copies, similarity=0.8, shingle_words=5)
    command(_train_toxicity, labels="")
    command(_drop_toxic, model=str, threshold=0.5)
    mix = command(_mix, default_weight=1.0, share=1.0, max_copies=1, seed=0)
    mix.add_argument("--weight", action="append", default=[], metavar="SOURCE=WEIGHT")
    command(_pack, **tokens)
    command(_order, **tokens, seed=0)
    command(_shard, shards=int)
    command(_search, where=str, count=20)
    command(_archive)
    command(_salvage)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the command in a session of its own, and return the exit status."""
    return cli.main(argv, build_parser())

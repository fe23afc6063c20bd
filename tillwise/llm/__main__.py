"""CLI with one subcommand per report and three that write token ids for training."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import packing, reports, shards
from tillwise.llm.corpus import read_table
from tillwise.llm.tokenizer import Tokenizer
from tillwise.session import build_session


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    return options.report(spark, options.corpus)


def _write_shards(spark: SparkSession, options: Namespace) -> DataFrame:
    documents = read_table(spark, options.corpus, "documents")
    tokenizer_path = options.tokenizer
    return shards.write_shards(
        documents, options.folder, Tokenizer(tokenizer_path), options.key
    )


def _pack_examples(examples: DataFrame, options: Namespace) -> DataFrame:
    limits = packing.SequenceLimits(
        *(vars(options)[name] for name in packing.SequenceLimits._fields)
    )
    return packing.assemble_sequences(
        packing.pack_pieces(packing.split_examples(examples, limits), limits)
    )


def _build_document_sequences(spark: SparkSession, options: Namespace) -> DataFrame:
    documents = read_table(spark, options.corpus, "documents")
    return _pack_examples(
        packing.build_document_examples(documents, Tokenizer(options.tokenizer)),
        options,
    )


def _build_instruction_sequences(spark: SparkSession, options: Namespace) -> DataFrame:
    turns = read_table(spark, options.corpus, "conversations")
    return _pack_examples(
        packing.build_conversation_examples(turns, Tokenizer(options.tokenizer)),
        options,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwise.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, **defaults: object) -> ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument(
            "corpus", help="folder with documents.parquet and the other tables"
        )
        command_parser.add_argument("output", help="new Parquet folder for the result")
        command_parser.set_defaults(**defaults)
        return command_parser

    for name, report in vars(reports).items():
        if name.endswith("_report"):
            add_command(
                name,
                inspect.getdoc(report).partition("\n")[0],
                run=_report,
                report=report,
            )

    shards_parser = add_command(
        "shards", "Write shuffled token shards and list the places.", run=_write_shards
    )
    shards_parser.add_argument("folder", help="new folder for the shards")
    shards_parser.add_argument(
        "--key", default=shards.ORDER_KEY, help="another key, another order"
    )

    summary = "Pack conversations, with loss on the answers."
    instruction_parser = add_command(
        "instruction_sequences", summary, run=_build_instruction_sequences
    )
    document_parser = add_command(
        "document_sequences",
        "Pack documents into sequences.",
        run=_build_document_sequences,
    )
    for subparser in (instruction_parser, document_parser):
        for name, limit in packing.DEFAULT_LIMITS._asdict().items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=int, default=limit
            )
    for subparser in (shards_parser, instruction_parser, document_parser):
        subparser.add_argument(
            "--tokenizer", help="JSON file; default: in TOKENIZER_DIR"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.run(build_session(), options).write.parquet(
        options.output, mode="errorifexists"
    )


if __name__ == "__main__":
    main()

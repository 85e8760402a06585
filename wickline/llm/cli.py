"""Generate reports on a text corpus, clean or encode it, or count tokens in flat files."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import queries
from wickline.llm.prefix_trie import PrefixTrie, collect_turns
from wickline.llm.repeated_spans import MIN_SPAN_BYTES, strip_repeated_spans
from wickline.llm.separator_scan import scan_token_files
from wickline.llm.tables import read_table
from wickline.llm.token_store import TokenStore
from wickline.llm.tokenizing import Encoder
from wickline.llm.whitening import whiten_embeddings
from wickline.session import build_session, materialize
from wickline.sources.folders import HadoopDirectory

REPORTS = {
    "quality": queries.quality_verdicts,
    "duplicates": queries.near_duplicate_classes,
    "contamination": queries.benchmark_contamination,
    "curriculum": queries.curriculum_plan,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "secrets": queries.secret_spans,
    "licenses": queries.license_labels,
    "repeats": queries.repeated_bytes,
    "components": queries.whitened_components,
    "prefixes": queries.conversation_prefixes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(build_session(), arguments)


def write_report(
    report: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    arguments: argparse.Namespace,
) -> None:
    """Write a report as Parquet."""
    report(spark, arguments.input).write.parquet(arguments.output)


def store_tokens(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Tokenize all documents and write them to a token store, ordered by document ID."""
    docs_df = read_table(spark, arguments.input, "documents")
    encoder = Encoder(arguments.end_id, arguments.tokenizer)
    store = TokenStore.write(docs_df, arguments.output, encoder)
    print(f"{store.documents} documents, {store.tokens} tokens")


def count_tokens(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count tokens per document in unindexed flat token files."""
    counts_df = scan_token_files(
        spark, arguments.input, arguments.end_id, f"<u{arguments.id_bytes}"
    )
    counts_df.write.parquet(arguments.output)


def cut_repeats(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Remove long substrings duplicated from earlier documents and write the cleaned documents."""
    cleaned_df = strip_repeated_spans(
        read_table(spark, arguments.input, "documents"), arguments.min_bytes
    )
    cleaned_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        arguments.output
    )


def store_whitened(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the whitened embeddings and save the whitening model alongside them as _model.json."""
    embeddings_df = read_table(spark, arguments.input, "embeddings")
    result = whiten_embeddings(
        embeddings_df, components=arguments.components, weighting=arguments.weighting
    )
    result.rows.drop("embedding").write.parquet(arguments.output)
    HadoopDirectory(spark, arguments.output).publish(
        "_model.json", result.model.to_json()
    )


def store_trie(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write conversations as a prefix trie (nodes, endings and order tables) that deduplicates shared turns."""
    conversations_df = materialize(
        collect_turns(read_table(spark, arguments.input, "conversations"))
    )
    trie = PrefixTrie.build(conversations_df)
    for name, df in {
        "nodes": trie.with_turns(conversations_df),
        "endings": trie.endings,
        "order": trie.order,
    }.items():
        df.write.parquet(f"{arguments.output}/{name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m wickline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        input_description: str = "corpus tables",
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=f"the folder with the {input_description}"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, report in REPORTS.items():
        add_command(name, partial(write_report, report), report.__doc__)
    cut_repeats_parser = add_command("cut-repeats", cut_repeats, cut_repeats.__doc__)
    cut_repeats_parser.add_argument(
        "--min-bytes",
        type=int,
        default=MIN_SPAN_BYTES,
        help="the length of the shortest string to cut",
    )
    whiten_parser = add_command("whiten", store_whitened, store_whitened.__doc__)
    whiten_parser.add_argument(
        "--components",
        type=int,
        help="how many to keep; by default all that have any variance",
    )
    whiten_parser.add_argument(
        "--weighting",
        choices=("count", "one"),
        default="count",
        help="what equal vectors weigh",
    )
    add_command("store-trie", store_trie, store_trie.__doc__)
    store_tokens_parser = add_command(
        "store-tokens", store_tokens, store_tokens.__doc__
    )
    store_tokens_parser.add_argument(
        "--tokenizer",
        help="a tokenizer file; by default the byte-level one in $TOKENIZER_DIR",
    )
    count_tokens_parser = add_command(
        "count-tokens",
        count_tokens,
        count_tokens.__doc__,
        input_description="token files",
    )
    count_tokens_parser.add_argument(
        "--id-bytes",
        type=int,
        choices=(2, 4),
        default=2,
        help="the width of a little-endian id",
    )
    for command_parser in (store_tokens_parser, count_tokens_parser):
        command_parser.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
    return parser

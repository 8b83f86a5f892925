"""CLI for the corpus operators. Commands read one Parquet table and write another, so a scheduler can chain them."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoodscope.cli import parse_parameter
from hoodscope.llm.bpe import BytePairTokenizer, decode_tokens, encode_texts
from hoodscope.llm.decontamination import drop_contaminated, find_contamination
from hoodscope.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from hoodscope.llm.licenses import scan_licenses
from hoodscope.llm.line_dedup import drop_repeated_lines
from hoodscope.llm.model_files import read_language_model, write_language_model
from hoodscope.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hoodscope.llm.page_differencing import extract_main_text
from hoodscope.llm.quality import calibrate_thresholds, judge_quality
from hoodscope.llm.substring_dedup import drop_repeated_passages
from hoodscope.llm.url_lists import apply_dated_lists
from hoodscope.operators.frames import discarding_steps
from hoodscope.session import build_session


class Command(NamedTuple):
    """A CLI subcommand. ``needs`` names the option that supplies the second argument of ``operator``, if any."""

    operator: Callable[..., DataFrame | LanguageModel]
    purpose: str
    needs: str | None = None


def _calibrate_and_evaluate(
    docs: DataFrame, labels: DataFrame, text_column: str = "text", **settings: Any
) -> DataFrame:
    return judge_quality(
        docs,
        calibrate_thresholds(docs, labels, text_column=text_column, **settings),
        text_column,
    )


COMMANDS = {
    "filter-urls": Command(
        apply_dated_lists, "Mark the captures that were blocked when fetched.", "lists"
    ),
    "extract-text": Command(extract_main_text, "Take the main text out of web pages."),
    "judge-quality": Command(
        _calibrate_and_evaluate,
        "Mark the documents that pass the quality rules.",
        "labels",
    ),
    "scan-licenses": Command(
        scan_licenses, "Add the licenses that each document states."
    ),
    "drop-lines": Command(drop_repeated_lines, "Cut lines that many documents hold."),
    "drop-passages": Command(
        drop_repeated_passages, "Cut passages that an earlier document holds."
    ),
    "group-copies": Command(
        group_near_duplicates, "List each document's group of near copies."
    ),
    "drop-copies": Command(
        drop_near_duplicates, "Keep one document of each group of near copies."
    ),
    "find-leaks": Command(
        find_contamination, "List the benchmark passages in each document.", "benchmark"
    ),
    "drop-leaks": Command(
        drop_contaminated, "Keep the documents without benchmark passages.", "benchmark"
    ),
    "train": Command(train_language_model, "Train a language model on all documents."),
    "score": Command(
        score_documents,
        "Give each document its log probability under a model.",
        "model",
    ),
    "encode": Command(encode_texts, "Add each document's token ids.", "tokenizer"),
    "decode": Command(
        decode_tokens, "Add the text that each row's token ids spell.", "tokenizer"
    ),
}
_AUXILIARY_INPUTS = {
    "lists": "Parquet table of list_name, pattern, action and effective_at",
    "labels": "Parquet table of document ids with their quality",
    "benchmark": "Parquet table of item_id and text",
    "model": "folder that the train command wrote",
    "tokenizer": "JSON file of a byte-level BPE tokenizer",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Existing output is never overwritten, and intermediate results are cleaned up at the end."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    command = COMMANDS[args.command]
    inputs = [spark.read.parquet(args.input)]
    if command.needs:
        inputs.append(
            _load_auxiliary_input(spark, command.needs, getattr(args, command.needs))
        )
    with discarding_steps():
        result = command.operator(*inputs, **dict(args.set))
        if isinstance(result, LanguageModel):
            write_language_model(result, args.output)
        else:
            result.write.parquet(args.output)


def _load_auxiliary_input(
    spark: SparkSession, input_type: str, path: str
) -> DataFrame | LanguageModel | BytePairTokenizer:
    if input_type == "tokenizer":
        return BytePairTokenizer.from_file(path)
    return (
        read_language_model(spark, path)
        if input_type == "model"
        else spark.read.parquet(path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoodscope.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="a new folder for the result")
        if command.needs:
            subparser.add_argument(
                f"--{command.needs}",
                required=True,
                help=_AUXILIARY_INPUTS[command.needs],
            )
        subparser.add_argument(
            "--set",
            type=parse_parameter,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter",
        )
    return parser

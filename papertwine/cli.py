"""The command line: one subcommand per file-to-file job, each printing its figures as JSON."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from papertwine.operators.matching import MatchRule
from papertwine.operators.selection import DATABASE_VENUES, Selection
from papertwine.plans import (
    entities,
    experiments,
    handover,
    linkage,
    preparation,
    resumable,
)
from papertwine.plans.result import JobResult
from papertwine.runtime import build_session, materialize
from papertwine.sources.dumps import BLANK_LINE, DIALECTS, INDEX_FIRST
from papertwine.sources.lines import read_lines
from papertwine.sources.paper_csv import write_csv
from papertwine.sources.store import Table

Job = Callable[[SparkSession, argparse.Namespace], dict]


def prepare(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Parse and filter both sources' dumps and write them as CSV."""
    result = preparation.prepare_dumps(
        spark, args.left, args.right, args.output, **_get_read_options(args)
    )
    return result.figures


def acquire(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Parse both sources' dumps in any encoding and store all their papers as a table."""
    paths = args.left, args.right, args.output
    return preparation.store_dumps(spark, *paths, args.encoding, args.dialect).figures


def export_catalogs(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write two Parquet catalogs as CSV, line breaks and all."""
    catalogs = spark.read.parquet(args.left), spark.read.parquet(args.right)
    return handover.export_catalogs(*catalogs, args.output, args.single_file).figures


def load_catalogs(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Store both sides of a CSV export as one table."""
    table = Table(spark, args.output)
    table.replace(handover.load_catalogs(spark, args.export).rows)
    return {"papers": table.read().count(), "output": args.output}


def validate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Report on blank-line dumps and keep the records that parsing would drop."""
    lines = materialize(read_lines(spark, args.dumps, args.encoding))
    result = preparation.check_dumps(lines, f"{args.output}/dropped")
    return _write_result(result, f"{args.output}/report")


def link_dumps(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Link both sources straight from their dumps."""
    rule = args.block_column, args.metric, args.threshold
    result = linkage.link_dumps(
        spark, args.left, args.right, *rule, **_get_read_options(args)
    )
    return _write_result(result, args.output)


def export_pairs(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Link prepared CSV sources and write the matched records side by side."""
    return linkage.export_pairs(
        spark, args.left, args.right, args.output, _rule(args)
    ).figures


def link_ngrams(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Link prepared CSV sources within n-gram blocks, under several metrics."""
    settings = args.gram_column, args.gram_length, args.threshold, args.metrics
    return _write_result(
        linkage.link_by_ngrams(spark, args.left, args.right, *settings), args.output
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rate a rule against the baseline on prepared CSV sources."""
    return _summarize_with_metrics(
        experiments.evaluate_linkage(spark, args.left, args.right, _rule(args))
    )


def sweep(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rate a grid of metrics and thresholds against the baseline on prepared CSV sources."""
    return _summarize_with_metrics(
        experiments.sweep_thresholds(spark, args.left, args.right, args.grid)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Go from dumps to the evaluation, resuming from the stages found in the output folder."""
    paths = args.left, args.right, args.output
    return _summarize_with_metrics(
        resumable.run_resumable(spark, *paths, _rule(args), **_get_read_options(args))
    )


def load_csv(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rewrite CSV files of any layouts in one, and set aside what cannot be used."""
    result = preparation.load_by_header(spark, args.csv, f"{args.output}/quarantine")
    return _write_result(result, f"{args.output}/papers")


def merge_citations(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build one citation graph from both sources' dumps and count each paper's citations."""
    paths = args.left, args.right, args.output
    result = entities.merge_citation_graphs(spark, *paths, _rule(args), args.encoding)
    return _write_result(result, f"{args.output}/counts")


def build_parser() -> argparse.ArgumentParser:
    """The parser; the chosen job is left in the ``job`` attribute of its result."""
    parser = argparse.ArgumentParser(
        prog="papertwine", description="Link two sources of papers."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Job, *paths: str) -> argparse.ArgumentParser:
        own = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        own.set_defaults(job=job)
        for path in paths:
            own.add_argument(path)
        return own

    _add_read_options(
        command(prepare, "left", "right", "output"), BLANK_LINE, case_sensitive=False
    )
    command(validate, "dumps", "output").add_argument("--encoding", default="UTF-8")

    acquisition = command(acquire, "left", "right", "output")
    acquisition.add_argument("--encoding", default="UTF-8")
    acquisition.add_argument("--dialect", choices=DIALECTS, default=BLANK_LINE)
    export = command(export_catalogs, "left", "right", "output")
    export.add_argument("--single-file", action="store_true")
    command(load_catalogs, "export", "output")

    from_dumps = command(link_dumps, "left", "right", "output")
    _add_read_options(from_dumps, INDEX_FIRST, case_sensitive=True)
    _add_match_rule_options(from_dumps, "levenshtein")

    _add_match_rule_options(
        command(export_pairs, "left", "right", "output"), "char_jaccard"
    )

    by_grams = command(link_ngrams, "left", "right", "output")
    by_grams.add_argument("--gram-column", default="authors")
    by_grams.add_argument("--gram-length", type=int, default=10)
    by_grams.add_argument("--threshold", type=float, default=0.9)
    by_grams.add_argument("--metrics", nargs="+", default=linkage.NGRAM_METRICS)

    _add_match_rule_options(command(evaluate, "left", "right"), "levenshtein")
    grid_help = 'for example {"levenshtein": [0.8, 0.9]}'
    command(sweep, "left", "right").add_argument(
        "--grid", type=json.loads, help=grid_help
    )

    command(load_csv, "csv", "output")
    citations = command(merge_citations, "left", "right", "output")
    citations.add_argument("--encoding", default="UTF-8")
    _add_match_rule_options(citations, "levenshtein")

    whole_run = command(run, "left", "right", "output")
    _add_read_options(whole_run, BLANK_LINE, case_sensitive=False)
    _add_match_rule_options(whole_run, "levenshtein")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        figures = args.job(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as refused:
        parser.error(str(refused))
    print(json.dumps(figures))


def _add_read_options(
    command: argparse.ArgumentParser, dialect: str, case_sensitive: bool
) -> None:
    command.add_argument("--encoding", default="UTF-8")
    command.add_argument("--dialect", choices=DIALECTS, default=dialect)
    command.add_argument("--year-from", type=int, default=DATABASE_VENUES.year_from)
    command.add_argument("--year-to", type=int, default=DATABASE_VENUES.year_to)
    command.add_argument(
        "--venues", default=DATABASE_VENUES.venue_pattern, metavar="PATTERN"
    )
    command.add_argument(
        "--case-sensitive",
        action=argparse.BooleanOptionalAction,
        default=case_sensitive,
    )


def _get_read_options(args: argparse.Namespace) -> dict:
    selection = Selection(
        args.year_from, args.year_to, args.venues, args.case_sensitive
    )
    return {"encoding": args.encoding, "dialect": args.dialect, "selection": selection}


def _add_match_rule_options(command: argparse.ArgumentParser, metric: str) -> None:
    command.add_argument("--block-column", default="pub_year")
    command.add_argument("--metric", default=metric)
    command.add_argument("--threshold", type=float, default=0.9)


def _rule(args: argparse.Namespace) -> MatchRule:
    return MatchRule(args.metric, args.threshold, block_on=(args.block_column,))


def _write_result(result: JobResult, output: str) -> dict:
    return {**result.figures, "output": write_csv(result.rows, output).folders()[-1]}


def _summarize_with_metrics(result: JobResult) -> dict:
    """Ratings have one row per rule, so they are printed along with the figures."""
    return {
        **result.figures,
        "ratings": [row.asDict() for row in result.rows.collect()],
    }

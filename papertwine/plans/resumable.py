"""Checkpointed end-to-end pipeline, from raw dumps to evaluation, that can resume after a failure."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from papertwine.operators.evaluation import evaluate
from papertwine.operators.matching import BASELINE_RULE, EDIT_RULE, MatchRule, match_ids
from papertwine.operators.selection import DATABASE_VENUES, Selection, filter_papers
from papertwine.plans.result import JobResult, finish_job
from papertwine.runtime import run_concurrently
from papertwine.schema import PAPER_COLUMNS
from papertwine.sources.dumps import BLANK_LINE, read_dumps
from papertwine.sources.store import Table


def run_resumable(
    spark: SparkSession,
    left_dumps: str,
    right_dumps: str,
    work_folder: str,
    rule: MatchRule = EDIT_RULE,
    baseline: MatchRule = BASELINE_RULE,
    encoding: str = "UTF-8",
    dialect: str = BLANK_LINE,
    selection: Selection = DATABASE_VENUES,
) -> JobResult:
    """Prepare both sides, match them under both rules, and evaluate ``rule`` against ``baseline``.

    Each stage is checkpointed as a table in ``work_folder``. A checkpoint is reused only if its
    write completed with the same settings, so changing a threshold reruns matching but not
    parsing. Dumps are assumed to be immutable; use a new directory for new dumps.
    """
    reused_stages: list[str] = []
    inputs = (left_dumps, right_dumps, encoding, dialect, selection)

    def run_stage(
        name: str, rules: Sequence[MatchRule], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = Table(spark, f"{work_folder}/{name}")
        fingerprints = [stage_rule.fingerprint() for stage_rule in rules]
        config_hash = hashlib.sha256(repr((inputs, fingerprints)).encode()).hexdigest()[
            :16
        ]
        if table.last_label() == config_hash:
            reused_stages.append(name)
        else:
            table.replace(compute(), config_hash)
        return table.read()

    def load_papers(side: str, path: str) -> DataFrame:
        def parse() -> DataFrame:
            parsed = read_dumps(spark, path, dialect, encoding)
            return filter_papers(parsed, selection).select(*PAPER_COLUMNS)

        return run_stage(f"{side}_papers", (), parse)

    def find_matches(name: str, match_rule: MatchRule) -> DataFrame:
        return run_stage(
            f"{name}_matches", (match_rule,), lambda: match_ids(left, right, match_rule)
        )

    def compute_metrics() -> DataFrame:
        return evaluate(expected, predicted).select(
            lit(left.count()).cast("bigint").alias("left_records"),
            lit(right.count()).cast("bigint").alias("right_records"),
            "*",
        )

    left, right = run_concurrently(
        lambda: load_papers("left", left_dumps),
        lambda: load_papers("right", right_dumps),
    )
    expected, predicted = run_concurrently(
        lambda: find_matches("baseline", baseline),
        lambda: find_matches("comparison", rule),
    )
    evaluation = run_stage("evaluation", (baseline, rule), compute_metrics)
    return finish_job("run_resumable", evaluation, reused_stages=sorted(reused_stages))

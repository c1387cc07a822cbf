"""End-to-end CLI tests for the file-based jobs, using synthetic dumps."""

import json

import pytest

from papertwine import MatchRule
from papertwine.cli import main
from papertwine.plans import resumable
from tests import brute_force, made_up
from tests.made_up import Paper


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    """Write the left and right dumps and return their paths and the selected papers in each."""
    dump_dir = tmp_path_factory.mktemp("dumps")
    paths = []
    selected = []
    for name, side in zip(("left", "right"), made_up.catalogs(), strict=True):
        text = "\n".join(made_up.dump_lines(side))
        (dump_dir / name).write_text(text)
        paths.append(str(dump_dir / name))
        parsed = map(Paper._make, brute_force.parse_dump(text))
        selected.append(brute_force.filter_selected_papers(parsed))
    return paths, selected


@pytest.fixture(scope="module")
def prepared(spark, dumps, tmp_path_factory):
    """Convert the dumps to CSV, dropping papers without an ID, and return the paths and papers."""
    output_dir = tmp_path_factory.mktemp("prepared")
    main(["prepare", *dumps[0], str(output_dir)])
    papers_with_ids = [[paper for paper in side if paper.paper_id] for side in dumps[1]]
    return [str(output_dir / "left"), str(output_dir / "right")], papers_with_ids


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


def expected_row_pairs(sides, score_fn, threshold=0.9):
    return [
        (a, b)
        for a, b in brute_force.same_year_pairs(*sides)
        if float(score_fn(brute_force.text_of(a), brute_force.text_of(b))) >= threshold
    ]


def expected_counts(sides, threshold=0.9):
    baseline, matches = (
        {(a.paper_id, b.paper_id) for a, b in pairs}
        for pairs in (
            expected_row_pairs(sides, brute_force.jaccard),
            expected_row_pairs(sides, brute_force.edit_similarity, threshold),
        )
    )
    return {
        "tp": len(baseline & matches),
        "fp": len(matches - baseline),
        "fn": len(baseline - matches),
    }


def test_link_dumps(run, dumps, tmp_path):
    stats = run(
        "link-dumps", *dumps[0], tmp_path, "--dialect=blank_line", "--no-case-sensitive"
    )
    assert (
        stats["matches"]
        == len(expected_row_pairs(dumps[1], brute_force.edit_similarity))
        > 0
    )


def test_validate(spark, run, dumps, tmp_path):
    report = spark.read.csv(
        run("validate", dumps[0][0], tmp_path)["output"], header=True
    ).first()
    assert int(report.records) > int(report.accepted) > len(dumps[1][0])


def test_evaluate_reads_prepare_output(run, prepared):
    stats = run("evaluate", *prepared[0])
    expected = expected_counts(prepared[1])
    assert stats["ratings"][0].items() >= expected.items()
    assert stats["comparison_pairs"] == expected["tp"] + expected["fp"]


def test_sweep(run, prepared):
    results = run("sweep", *prepared[0], '--grid={"Levenshtein": [0.6, 0.95]}')[
        "ratings"
    ]
    assert [result["threshold"] for result in results] == [0.6, 0.95]
    for result in results:
        assert (
            result.items() >= expected_counts(prepared[1], result["threshold"]).items()
        )


def test_export_pairs_overwrites_previous_output(run, prepared, tmp_path):
    run("export-pairs", *prepared[0], tmp_path, "--threshold=0.8")
    stats = run("export-pairs", *prepared[0], tmp_path)
    assert stats["matches"] == len(expected_row_pairs(prepared[1], brute_force.jaccard))


def test_link_ngrams(run, prepared, tmp_path):
    options = "--gram-column=title", "--gram-length=7", "--metrics=char_jaccard"
    stats = run("link-ngrams", *prepared[0], tmp_path, *options)
    ngrams = {
        paper: brute_force.char_ngrams(paper.title, 7)
        for side in prepared[1]
        for paper in side
    }
    pairs = [
        (a, b)
        for a, b in expected_row_pairs(prepared[1], brute_force.jaccard)
        if ngrams[a] & ngrams[b]
    ]
    assert stats["matches"] == {"char_jaccard": len(pairs)}
    assert stats["blocks"] == len(set().union(*ngrams.values()))


@pytest.mark.parametrize(
    "option", ["--metric=soundex", "--block-column=isbn", "--threshold=0"]
)
def test_rejects_invalid_options_before_writing_output(run, dumps, tmp_path, option):
    with pytest.raises(SystemExit):
        run("link-dumps", *dumps[0], tmp_path, option)
    assert not list(tmp_path.iterdir())


def test_failed_run_resumes_from_completed_stages(
    spark, run, dumps, tmp_path, monkeypatch
):
    def failing_match_ids(left, right, rule):
        matches = original_match_ids(left, right, rule)
        return (
            matches.filter("raise_error('lost') IS NULL")
            if rule == MatchRule()
            else matches
        )

    original_match_ids = resumable.match_ids
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(resumable, "match_ids", failing_match_ids)
        run("run", *dumps[0], tmp_path)

    completed_stages = ["baseline_matches", "left_papers", "right_papers"]
    resumed_run = run("run", *dumps[0], tmp_path)
    assert resumed_run["reused_stages"] == completed_stages
    assert resumed_run["ratings"][0].items() >= expected_counts(dumps[1]).items()
    assert resumed_run["ratings"][0]["left_records"] == len(dumps[1][0])

    rerun = run("run", *dumps[0], tmp_path)
    assert len(rerun["reused_stages"]) == 5
    assert rerun["ratings"] == resumed_run["ratings"]

    stricter_run = run("run", *dumps[0], tmp_path, "--threshold=0.99")
    assert stricter_run["reused_stages"] == completed_stages
    assert stricter_run["ratings"][0].items() >= expected_counts(dumps[1], 0.99).items()

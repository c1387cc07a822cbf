"""Tests for parallel reads of a single file with any quoting or encoding, using synthetic data."""

import csv
import io
import json
import random

import pytest

from papertwine import cli, read_dumps
from papertwine.plans.handover import export_catalogs, load_catalog, load_catalogs
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers

HEADER = "Paper ID,Title,Authors,Publication Venue,Year"
# Characters with a line-feed byte in some encoding, next to others with a zero byte.
TRICKY_UNICODE_CHARS = "上\u0a05Ā\u0a0aĊĀ\u0a05𠮷\U0001000a\u0d0a"


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def make_edge_case_papers(count):
    rng = random.Random(count)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        '"\n"',
        "\\",
        " ",
        "𠮷",
        "NA",
        "1,a,b,c,2000\n",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6))) or None

    rows = [
        Paper(f"0{n}", random_text(), random_text(), random_text(), n - 3)
        for n in range(count)
    ]
    return [*rows, rows[0], Paper(None, "line\n" * 80, "\ra", f"\n{HEADER}\n", None)]


@pytest.mark.parametrize("single_file", [False, True])
def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, tmp_path, single_file
):
    rows = make_edge_case_papers(40)
    empty_df = papers(spark, [])
    export_catalogs(empty_df, papers(spark, [Paper("old", "Replaced")]), str(tmp_path))
    result = export_catalogs(papers(spark, rows), empty_df, str(tmp_path), single_file)
    assert_same_rows(
        load_catalogs(spark, str(tmp_path)).rows, [("left", *row) for row in rows]
    )
    files = list((tmp_path / result.figures["folders"][0]).glob("*.csv"))
    records = []
    for path in files:
        header, *data_rows = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert ",".join(header) == HEADER
        records += data_rows
    assert (len(files) == 1) == single_file
    assert sorted(records) == sorted(
        ["" if v is None else str(v) for v in row] for row in rows
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Paper ID,Title\n1,a", "lacks the columns"),
        (f"{HEADER}\n1,a,b,c,soon", "bad year"),
    ],
)
def test_load_catalog_fails_on_malformed_csv(spark, tmp_path, text, complaint):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_catalog(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("encoding", "written_as", "mark", "ending", "split_bytes"),
    [
        ("UTF-16LE", "UTF-16LE", "", "\n", 211),
        ("UTF-16BE", "UTF-16BE", "", "\r\n", 211),
        ("UTF-16", "UTF-16LE", "\ufeff", "\r\n", 10**6),
        ("UTF-16", "UTF-16BE", "\ufeff", "\r", 501),
        ("UTF-32", "UTF-32LE", "\ufeff", "\n", 611),
        ("GB18030", "GB18030", "", "\n", 211),
    ],
)
def test_read_dumps_decodes_multibyte_encodings(
    spark, tmp_path, encoding, written_as, mark, ending, split_bytes
):
    rows = [
        row._replace(title=f"{TRICKY_UNICODE_CHARS}{row.title}{TRICKY_UNICODE_CHARS}")
        for row in made_up.catalogs()[0]
    ]
    lines = [
        "#*Opening",
        "#t1999",
        "",
        *made_up.dump_lines(rows[20:32]),
        "#t2000",
        "#c上",
    ]
    text = ending.join(lines)
    (tmp_path / "a b.txt").write_bytes((mark + text).encode(written_as))
    session = session_with_split_size(spark, split_bytes)
    actual = read_dumps(session, str(tmp_path), encoding=encoding)
    assert_same_rows(
        actual, [("a b.txt", *row) for row in brute_force.parse_dump(text)]
    )


def test_read_dumps_replaces_undecodable_bytes(spark, tmp_path):
    # Deliberately corrupt the input with an unpaired surrogate.
    (tmp_path / "dump").write_bytes(
        "#*a\ud800b\n#t2000".encode("utf-16-le", "surrogatepass")
    )
    assert (
        read_dumps(spark, str(tmp_path), encoding="UTF-16LE").first().title
        == "a\ufffdb"
    )


def test_cli_export_and_load_round_trip(spark, tmp_path, capsys):
    (tmp_path / "dump").write_bytes("#*Title\n#t2000".encode("utf-16"))
    cli.main(
        [
            "acquire",
            *[f"{tmp_path}/dump"] * 2,
            f"{tmp_path}/papers",
            "--encoding",
            "UTF-16",
        ]
    )
    snapshot_dir = f"{tmp_path}/papers/00000001-full"
    cli.main(
        [
            "export-catalogs",
            snapshot_dir,
            snapshot_dir,
            f"{tmp_path}/csv",
            "--single-file",
        ]
    )
    cli.main(["load-catalogs", f"{tmp_path}/csv", f"{tmp_path}/back"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["papers"] == 4

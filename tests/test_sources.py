"""Tests for reading dumps and CSV files. All dumps, including malformed ones, are synthetic."""

import csv

import pytest

from papertwine import Selection, filter_papers, read_dumps
from papertwine.sources.dumps import DIALECTS, INDEX_FIRST
from papertwine.sources.store import Table
from papertwine.sources.validation import validate_dumps
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers

THREE_RECORDS = (
    "#*Alpha\n#@A. One\n#t1999\n#cVLDB\n#index1\n#%77\n#!ignored abstract\n\n"
    "#*Beta\n#*Beta again\n#tabcd\n#cSIGMOD\n#index2\n\n\n"
    "#*Gamma\n#t2001\n#cSigmod Record\n#index3"
)


def test_read_dumps_parses_expected_records(spark, tmp_path):
    (tmp_path / "a b+c.txt").write_text(THREE_RECORDS)
    assert_same_rows(
        read_dumps(spark, str(tmp_path)),
        [
            ("a b+c.txt", "1", "Alpha", "A. One", "VLDB", 1999),
            ("a b+c.txt", "3", "Gamma", "", "Sigmod Record", 2001),
        ],
    )


@pytest.mark.parametrize("dialect", DIALECTS)
@pytest.mark.parametrize(
    ("ending", "split_bytes"), [("\n", 40), ("\r\n", 97), ("\r", 10**6)]
)
def test_records_stay_intact_across_input_splits(
    spark, tmp_path, configure, dialect, ending, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = []
    for name, catalog in zip("ab", made_up.catalogs(), strict=True):
        text = ending.join(made_up.dump_lines(catalog[20:38], dialect == INDEX_FIRST))
        (tmp_path / name).write_bytes(text.encode())
        expected += [
            (name, *row) for row in brute_force.parse_dump(text, dialect == INDEX_FIRST)
        ]
    assert_same_rows(read_dumps(spark, str(tmp_path), dialect), expected)


def test_part_files_are_read_as_one_dump(spark, tmp_path):
    partition_dir = tmp_path / "file_name=007"
    partition_dir.mkdir()
    for part, text in [
        (9, "#index1\n#*First"),
        (10, "#*Second"),
        (11, "#t2000\n\n#t2001"),
    ]:
        (partition_dir / f"part-{part}").write_text(text)
    assert_same_rows(
        read_dumps(spark, str(tmp_path)),
        [("007", "1", "Second", "", "", 2000), ("007", "", "", "", "", 2001)],
    )


@pytest.mark.parametrize(
    ("encoding", "title"),
    [("latin-1", "Café"), ("cp1252", "“Œuvre”"), ("koi8-r", "запрос")],
)
def test_single_byte_encodings_are_decoded(spark, tmp_path, encoding, title):
    (tmp_path / "dump").write_bytes(f"#*{title}\xa0\n#t2000".encode(encoding))
    assert read_dumps(spark, str(tmp_path), encoding=encoding).first().title == title


@pytest.mark.parametrize(
    "option",
    [
        *({"encoding": name} for name in ("utf-7", "iso2022_jp", "hex", "none")),
        {"dialect": "xml"},
    ],
    ids=str,
)
def test_unsupported_encodings_and_dialects_are_rejected(spark, tmp_path, option):
    with pytest.raises(ValueError):
        read_dumps(spark, str(tmp_path), **option)


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), "abc"),
        (Selection(case_sensitive=True), "bc"),
        (Selection(1994, 2000, "ICDE|^VLDB"), "de"),
    ],
)
def test_selection_filters_by_venue_and_year(spark, selection, kept):
    venue_years = [
        ("Sigmod Record", 1995),
        ("PVLDB", 2000),
        ("VLDB", 2004),
        ("VLDB", 1994),
    ]
    venue_years += [
        ("ICDE", 2000),
        ("VLDB", 2005),
        ("VLDB", None),
        (None, 2000),
        ("ſigmod", 2000),
    ]
    rows = [
        (paper_id, "", "", *venue_year)
        for paper_id, venue_year in zip("abcdefghi", venue_years, strict=True)
    ]
    assert_same_rows(
        filter_papers(papers(spark, rows), selection).select("paper_id"), kept
    )

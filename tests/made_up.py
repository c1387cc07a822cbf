"""Generate small edge-case tables. All papers, people and corruptions are synthetic test data."""

import csv
import io
import random
from collections import namedtuple
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

Paper = namedtuple(
    "Paper", "paper_id title authors venue pub_year", defaults=["Ann Lee", "VLDB", 2000]
)
Delivery = namedtuple(
    "Delivery", ["delivery_id", "side", *Paper._fields, "changed_at", "received_at"]
)

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
WORDS = "query index stream Join of the views Café naïve δίκτυο запрос 数据库 𝒩-way log_2".split()
AUTHOR_NAMES = [
    "Ann Lee",
    "Bartholomew Quince",
    "Zoë Müller-Ost",
    "Li 𠮷田 Wenqing",
    "Odalys Ferreira",
]
VENUES = ["VLDB", "SIGMOD Record", "pvldb", "Sigmod", "ICDE", "", None]
YEARS = [1995, 2000, 2000, 2000, 2004, 2005, 0, None]

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PAPER_COLUMN_TYPES = {**dict.fromkeys(Paper._fields, _TEXT), "pub_year": pa.int32()}
_LINE_COLUMN_TYPES = {
    "file_name": _TEXT,
    "line_no": pa.int64(),
    "side": _TEXT,
    "line_text": _TEXT,
}
TABLE_COLUMN_TYPES = {
    "left_papers": _PAPER_COLUMN_TYPES,
    "right_papers": _PAPER_COLUMN_TYPES,
    "paper_feed": {"delivery_id": pa.int64(), "side": _TEXT}
    | _PAPER_COLUMN_TYPES
    | {"changed_at": _TIME, "received_at": _TIME},
    "pair_labels": {"label_id": pa.int64(), "left_id": _TEXT, "right_id": _TEXT}
    | {"is_match": pa.bool_()},
    "dump_lines": _LINE_COLUMN_TYPES,
    "index_first_lines": _LINE_COLUMN_TYPES,
    "csv_lines": _LINE_COLUMN_TYPES,
    "dump_files": {"file_id": pa.int64(), "side": _TEXT, "charset_name": _TEXT}
    | {"file_bytes": pa.binary(), "received_at": _TIME},
}


def write_table(path, table, rows):
    records = [dict(zip(TABLE_COLUMN_TYPES[table], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMN_TYPES[table])), path
    )


def write_tables(output_dir, tables):
    for table in TABLE_COLUMN_TYPES:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def add_typos(rng, text, num_edits, alphabet="abcxyz é𠮷"):
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randint(0, len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice(
            ["", rng.choice(alphabet)]
        )
    return "".join(chars)


def make_match_chain(length, year=2001):
    """Return left and right papers forming a chain in which only adjacent papers match."""
    titles = ["x" * (4 * step) + "o" * (4 * (15 - step)) for step in range(16)]
    titles += ["y" * (4 * step) + "x" * (4 * (15 - step)) for step in range(1, 16)]
    chain = [
        Paper(f"chain{(7 * n) % 31:02d}", titles[n], pub_year=year)
        for n in range(length)
    ]
    return chain[::2], chain[1::2]


@cache
def catalogs(seed=0):
    rng = random.Random(seed)
    left, right = map(list, make_match_chain(24))
    for index in range(60):
        title = " ".join(rng.choices(WORDS, k=rng.randint(1, 7)))
        authors = ", ".join(rng.sample(AUTHOR_NAMES, rng.randint(0, 3)))
        paper = Paper(
            f"{index:03d}", title, authors, rng.choice(VENUES), rng.choice(YEARS)
        )
        for side in (left, right):
            side.extend(
                _make_variant(rng, paper) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
            )
    for side in (left, right):
        side += [
            Paper("blank", None, None),
            Paper("empty", "", ""),
            Paper("", "?", None),
        ]
        side += [Paper(f"copy{n}", "Editorial", AUTHOR_NAMES[1]) for n in range(5)]
        side += [
            Paper(paper_id, 'NA, "null" \\', " null ")
            for paper_id in ("1e5", "Ａ", "𠮷")
        ]
        side += rng.sample(side, 8)
    left += [
        Paper("edge", "abcdefghi", None),
        Paper("alone", "Far ahead", pub_year=9999),
    ]
    right += [Paper("edge", "abcdefghx", None), Paper("copy1", "abcdefghi", None)]
    return left, right


def _make_variant(rng, paper):
    changes = [
        {"title": add_typos(rng, paper.title, rng.randint(1, 4))},
        {"title": add_typos(rng, paper.title, rng.randint(5, 18))},
        {"title": paper.title.upper().replace("É", "E\u0301") + "."},
        {"title": paper.title.replace(" ", "\xa0 ", 1)},
        {"authors": rng.choice([None, paper.authors + ", et al."])},
        {"venue": rng.choice(VENUES)},
        {"pub_year": rng.choice(YEARS)},
        {"paper_id": f"{rng.randrange(90):03d}"},
        {"paper_id": f"{rng.randrange(90):03d}"},
    ]
    for change in rng.sample(changes, rng.randint(0, 2)):
        paper = paper._replace(**change)
    return paper


@cache
def feed(seed=0):
    rng = random.Random(seed)
    catalog_papers = [paper for side in catalogs() for paper in side]
    deliveries = []
    for delivery_id in range(110):
        paper = rng.choice(catalog_papers)
        paper_id = rng.choice(
            [paper.paper_id, rng.choice(catalog_papers).paper_id, f"n{delivery_id}"]
        )
        paper = paper._replace(paper_id=paper_id)
        changed_at = START_TIME + timedelta(hours=12 * rng.randrange(50))
        received_at = changed_at + timedelta(hours=rng.choice([-12, 0, 0, 24, 36, 480]))
        side = rng.choice(["left", "right"])
        deliveries.append(Delivery(delivery_id, side, *paper, changed_at, received_at))
    return deliveries + rng.sample(deliveries, 15)


def labels():
    rng = random.Random(0)
    left, right = catalogs()
    pairs = [(a[0], a[0]) for a in left] + [(rng.choice(left)[0], b[0]) for b in right]
    return [
        (label_id, a, b, rng.choice([a == b] * 8 + [a != b, None]))
        for label_id, (a, b) in enumerate([*pairs, ("unknown", "001")])
    ]


def dump_lines(papers, index_first=False, seed=0):
    rng = random.Random(seed)
    noise_lines = [
        "#t n.d.",
        "#t+2001",
        "#t２００１",
        "#t99999999999",
        "#t 1999\xa0",
        " #t1998",
        "#cited 3",
    ]
    noise_lines += ["#*Again\x0cand\u2028again\x85", "#%17", "#!" + "long " * 40]
    noise_lines += ["#T2000", "#index", "#@"]
    lines = ["Export of records", "#t2000"]
    for paper in papers:
        tagged_values = zip(("#index", "#*", "#@", "#c", "#t"), paper, strict=True)
        first, *rest = (
            f"{tag}{value}" for tag, value in tagged_values if value is not None
        )
        rest += rng.sample(noise_lines, rng.choice([0, 0, 0, 1, 2]))
        record = [first, *rng.sample(rest, len(rest))]
        lines += record if index_first else rng.sample(record, len(record))
        lines += rng.choice([[""]] * 8 + [["", ""], [" \t\xa0"], []])
    return [*lines, "#indexlast", "#t2002"]


def csv_lines(papers):
    buffer = io.StringIO()
    csv.writer(buffer).writerows((index, *paper) for index, paper in enumerate(papers))
    malformed_lines = [
        "",
        '1,cut,"open quote',
        "2,short,a,b",
        "3,long,a,b,c,2000,x",
        '4,q,a"b,c,d,2000',
    ]
    malformed_lines += [
        "5,junk,a,b,c,2000.0",
        '6,tail,"a"b,c,d,2000',
        '"7","007","","""","x","2000"',
    ]
    header = "index,Paper ID,Title,Authors,Publication Venue,Year"
    return [header, *malformed_lines, *buffer.getvalue().split("\r\n")]


def dump_files():
    latin1_papers = [
        paper for paper in catalogs()[0] if max(map(ord, repr(paper))) < 256
    ]
    lines_by_charset = {
        "ISO-8859-1": [
            line for line in dump_lines(latin1_papers) if max(line or " ") < "Ā"
        ]
    }
    lines_by_charset["UTF-8"] = lines_by_charset["UTF-16LE"] = dump_lines(catalogs()[1])
    contents = [
        (charset, line_ending.join(lines).encode(charset))
        for charset, lines in lines_by_charset.items()
        for line_ending in ("\n", "\r\n", "\r")
    ]
    valid_record = "#index1\n#cVLDB\n#t2000\n"
    utf16_record = valid_record.encode("UTF-16LE")
    contents += [
        (None, valid_record.encode()),
        ("unknown", valid_record.encode()),
        ("UTF-8", b""),
    ]
    invalid_utf8 = (b"\xff", b"\xed\xa0\x80", b"\xc0\xaf")
    contents += [("UTF-8", valid_record.encode() + suffix) for suffix in invalid_utf8]
    contents += [
        ("UTF-16LE", utf16_record + suffix)
        for suffix in (b"a", b"\x00\xd8", b"\x00\xdca\x00")
    ]
    return [
        (
            file_id,
            ("left", "right")[file_id % 2],
            *content,
            START_TIME + timedelta(days=file_id),
        )
        for file_id, content in enumerate(contents)
    ]


def make_edge_case_tables():
    def build_line_rows(make_lines):
        return [
            (f"part {part}+%.txt", 700 * index - 9000, side, line)
            for side, papers in zip(("left", "right"), catalogs(), strict=True)
            for part in range(2)
            for index, line in enumerate(make_lines(papers[part::2]))
        ] + [("007", 1, "left", " ")]

    return {
        "left_papers": catalogs()[0],
        "right_papers": catalogs()[1],
        "paper_feed": feed(),
        "pair_labels": labels(),
        "dump_lines": build_line_rows(dump_lines),
        "index_first_lines": build_line_rows(
            lambda papers: dump_lines(papers, index_first=True)
        ),
        "csv_lines": build_line_rows(csv_lines),
        "dump_files": dump_files(),
    }


def write_landing_files(landing_dir, file_rows):
    """Write ``dump_files`` rows to a landing directory and return them as dicts keyed by column."""
    for file_id, side, charset, content, _ in file_rows:
        path = landing_dir / side / (charset or "undeclared") / f"{file_id}.txt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return [
        dict(zip(TABLE_COLUMN_TYPES["dump_files"], row, strict=True))
        for row in file_rows
    ]

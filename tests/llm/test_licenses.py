"""Test license detection on synthetic notices that differ from the templates, and on sample data."""

import functools
import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from papertwine.llm.corpus import read
from papertwine.llm.license_model import tokenize_template, train
from papertwine.llm.license_templates import NOTICE_TEXTS, build_default_templates
from papertwine.llm.licenses import (
    BLANK_LINE,
    find_notices,
    fit_license_model,
    licenses_by_document,
)
from papertwine.llm.queries import document_licenses
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)

HELD_OUT_NOTICES = [
    (
        "MIT",
        "Copyright 2020 Ada. This project is released under the MIT license, see LICENSE.",
    ),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    ("Apache", "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0!!"),
    (
        "GPL",
        "The tool is distributed under the GNU General Public License version 2 or later.",
    ),
    (
        "LGPL",
        "This package is licensed under the GNU Lesser General Public License, v2.1.",
    ),
    ("AGPL", "Our server is released under the GNU Affero General Public License."),
    ("BSD", "Code is licensed under the BSD 3-Clause License unless noted."),
    ("CC-BY", "Photo by Kim, licensed under CC BY 4.0."),
    (
        "CC-BY-SA",
        "All articles are licensed under CC BY-SA 4.0; additional terms may apply.",
    ),
    ("CC-BY-NC", "The dataset is released under CC BY-NC-SA 4.0"),
    ("proprietary", "© 2019 Example Corp. All rights reserved."),
    ("unknown", "Licensed under the Walrus Open License, Version 2.0."),
    ("unknown", "Researchers at MIT released a study on license plates."),
    ("unknown", "Apache helicopters flew under the bridge."),
    ("unknown", "The general public has all the rights."),
    ("unknown", generate_text(0, 80)),
]


@functools.cache
def model():
    return train(
        build_default_templates(),
        [generate_text(n, n % 40).split() for n in range(400)],
    )


def scan_licenses(docs, **options):
    return licenses_by_document(docs, find_notices(docs, model(), **options)).collect()


def test_classifies_held_out_notices(spark):
    actual = scan_licenses(
        documents(spark, [(n, text) for n, (_, text) in enumerate(HELD_OUT_NOTICES)])
    )
    assert [row.license for row in sorted(actual)] == [
        family for family, _ in HELD_OUT_NOTICES
    ]


def test_confirms_only_notices_matching_template_word_order(spark):
    mit = "Released under the MIT License."
    apache = "the Apache License, Version 2.0."
    scattered_keywords = "The prisoner was released under the amnesty.\nShe then joined the MIT faculty.\n"
    cases = [
        (f"{scattered_keywords}Her driving license had expired.", "unknown", []),
        (
            "It protects all rights of citizens.\nWater rights reserved for us stay.",
            "unknown",
            [],
        ),
        ("This code is not released under the MIT License.", "unknown", []),
        (
            f"Copyright (c) 2020 Ada. All rights reserved.\n{mit}",
            "MIT",
            ["MIT", "proprietary"],
        ),
        (
            f"{mit} Bundled fonts are licensed under {apache}",
            "Apache",
            ["Apache", "MIT"],
        ),
        (
            f"See the GNU General Public License, version 2.\n\n{NOTICE_TEXTS['LGPL'][0]}",
            "LGPL",
            None,
        ),
        (
            "Released under the GNU AGPL v3.\n\nReleased under the GNU LGPL v3.",
            "AGPL",
            None,
        ),
        (
            "Released under the GNU LGPL v3.\n\nReleased under the GNU AGPL v3.",
            "LGPL",
            None,
        ),
    ]
    actual = sorted(
        scan_licenses(documents(spark, [(n, case[0]) for n, case in enumerate(cases)]))
    )
    assert [row.license for row in actual] == [case[1] for case in cases]
    assert [row.families for row in actual[:5]] == [case[2] for case in cases[:5]]


def test_probabilities_match_reference_logistic_regression(spark):
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(HELD_OUT_NOTICES)])
    notices = find_notices(docs, model()).collect()
    assert len(notices) >= 11
    for notice in notices:
        words = tokenize_template(HELD_OUT_NOTICES[notice.doc_id][1])
        family_index = model().families.index(notice.family)
        ngrams = {*words, *map(" ".join, pairwise(words))} & model().weights.keys()
        logit = model().biases[family_index] + sum(
            model().weights[ngram][family_index] for ngram in ngrams
        )
        assert notice.probability == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-9)


def test_all_logits_are_negative_without_cue_words():
    cues = set(model().cues)
    non_cue_weights = [
        weights
        for ngram, weights in model().weights.items()
        if cues.isdisjoint(ngram.split())
    ]
    assert non_cue_weights
    assert (np.maximum(non_cue_weights, 0).sum(axis=0) + model().biases < 0).all()


def test_confirmation_requires_min_template_similarity(spark):
    docs = documents(spark, [(1, "under the GNU Affero General Public")])
    (notice,) = find_notices(docs, model(), min_similarity=0.99).collect()
    assert (notice.family, notice.confirmed) == ("AGPL", False)
    assert scan_licenses(docs, min_similarity=0.99) == [
        (1, "unknown", None, None, [], 1)
    ]


def test_hard_wrapped_notice(spark):
    text = (
        "Intro.\n\n# Permission is hereby granted, free of\n# charge, to any person obtaining a\n"
        "# copy of this software and associated\n# documentation files"
    )
    notices = find_notices(
        documents(spark, [(1, text)]), model(), paragraph_break=BLANK_LINE
    )
    assert notices.select("paragraph_no", "family", "similarity").collect() == [
        (1, "MIT", 1)
    ]


def test_detects_notices_regardless_of_line_wrapping(spark):
    def wrap_notice(family, width):
        return textwrap.indent(textwrap.fill(NOTICE_TEXTS[family][0], width), " * ")

    cases = [
        (
            [family],
            separator.join(
                [generate_text(1, 40), wrap_notice(family, width), generate_text(2, 40)]
            ),
        )
        for family in ("BSD", "GPL", "MIT")
        for width in (15, 40, 72)
        for separator in ("\n", "\r\n\r\n")
    ]
    cases.append(
        (["BSD", "MIT"], f"{wrap_notice('MIT', 40)}\n{wrap_notice('BSD', 40)}")
    )
    cases.append((["MIT"], wrap_notice("MIT", 50).replace("\n", " also\n")))
    cases.append(
        (
            [],
            "\n".join(text for family, text in HELD_OUT_NOTICES if family == "unknown"),
        )
    )
    actual = scan_licenses(
        documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    )
    assert [row.families for row in sorted(actual)] == [
        families for families, _ in cases
    ]


def test_detects_licenses_in_sample_data_without_python_udfs(spark, data_dirs):
    family_by_keyword = {
        "apache": "Apache",
        "gnu": "GPL",
        "by-nc": "CC-BY-NC",
        "released": "MIT",
    }
    family_by_keyword["reserved"] = "proprietary"
    expected = [
        (
            row.doc_id,
            [
                f
                for keyword, f in family_by_keyword.items()
                if re.search(rf"(?i)\b{keyword}\b", row.text)
            ],
        )
        for row in read(spark, data_dirs["small"], "documents").collect()
    ]
    result = document_licenses(spark, data_dirs["small"])
    assert sort_rows_null_safe(
        result.select("doc_id", "families").collect()
    ) == sort_rows_null_safe(expected)
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().toString())


def test_edge_case_rows(spark):
    notice = "Released under the MIT License."
    multi_notice_text = f"{generate_text(1, 40_000)} {notice}\nAll rights reserved."
    rows = [
        *make_edge_case_rows(),
        (20, notice),
        (21, notice),
        (21, notice),
        (22, multi_notice_text),
        (None, notice),
    ]
    docs = documents(spark, rows)
    actual = licenses_by_document(
        docs, find_notices(docs, fit_license_model(docs))
    ).collect()
    actual = {row.doc_id: row for row in actual}
    assert set(actual) == {row[0] for row in rows}
    assert {doc_id for doc_id, row in actual.items() if row.families} == {
        20,
        21,
        22,
        None,
    }
    assert actual[20][1:] == actual[21][1:] == actual[None][1:]
    assert actual[22].families == ["MIT", "proprietary"]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        licenses_by_document(
            docs, find_notices(docs, fit_license_model(docs))
        ).collect()
        == []
    )

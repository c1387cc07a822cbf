"""Compare incrementally maintained token totals with a full recount of the final state."""

import functools
import json
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from papertwine.llm.token_ledger import TokenLedger
from papertwine.llm.tokenizer import Tokenizer
from papertwine.sources import store
from tests.llm.made_up import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_file_mtimes, stop_before_writing

TIKTOKEN_TOKENIZER = Tokenizer.from_file("byte_bpe_50k.tiktoken")
SENTENCEPIECE_TOKENIZER = Tokenizer.from_file("piece_bpe_32k.model")


@functools.cache
def independent(tokenizer):
    """Return a reference encoder for the same vocabulary, bypassing papertwine's loader."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    if tokenizer == SENTENCEPIECE_TOKENIZER:
        return sentencepiece.SentencePieceProcessor(
            f"{tokenizer_dir}/piece_bpe_32k.model"
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    hf_tokenizer.encode_special_tokens = True
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


def compute_expected_token_counts(rows, tokenizer=TIKTOKEN_TOKENIZER):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(independent(tokenizer)(text or ""))
    return [
        (*group, tokenizer.version, doc_counts[group], token_counts[group])
        for group in doc_counts
    ]


def ids(spark, *doc_ids):
    return documents(spark, [(doc_id, None) for doc_id in doc_ids])


def test_token_counts_match_reference_for_all_vocabulary_formats(spark):
    texts = [
        None,
        "",
        "it's <|endoftext|> 😀\n\n  x ",
        generate_text(1, 9000).replace(" ka", " \n ka"),
    ]
    minified = json.dumps(
        [{"id": n, "name": generate_text(n, 1)} for n in range(8000)], separators=",:"
    )
    texts += [minified, f"{minified} and{' ' * 1_100_000}more", "ab" * 15_001]
    all_tokenizers = [
        TIKTOKEN_TOKENIZER,
        Tokenizer.from_file("byte_bpe_50k.json"),
        SENTENCEPIECE_TOKENIZER,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    counts = docs_df.select(
        "doc_id", *(tokenizer.count(col("text")) for tokenizer in all_tokenizers)
    ).collect()
    assert sort_rows_null_safe(counts) == [
        (n, *(len(independent(tokenizer)(text or "")) for tokenizer in all_tokenizers))
        for n, text in enumerate(texts)
    ]


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    state = {}
    batches = [
        ([(n, generate_text(n, n), "en", f"s{n % 3}") for n in range(12)], []),
        (
            [
                (1, "revised", "fr", "s1"),
                (2, generate_text(2, 2), "en", "s9"),
                (20, "new", None, None),
            ],
            [],
        ),
        ([(4, "deleting wins", "en", "s1")], [0, 2, 3, 4, 6, 9, 99, None]),
        ([(3, "back again", "en", "s2"), (5, generate_text(5, 5), "en", "s2")], [0]),
    ]
    for batch_index, (rows, deleted_ids) in enumerate(batches):
        assert ledger.commit(
            f"b{batch_index}",
            [TIKTOKEN_TOKENIZER],
            documents(spark, rows),
            ids(spark, *deleted_ids),
        )
        state |= {row[0]: row for row in rows}
        state = {
            doc_id: row for doc_id, row in state.items() if doc_id not in deleted_ids
        }
        assert sort_rows_null_safe(ledger.totals().collect()) == sort_rows_null_safe(
            compute_expected_token_counts(state.values())
        )
    assert {row.doc_id for row in ledger.document_counts().collect()} == set(state)


def test_commit_is_idempotent_after_failure_and_later_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [(1, "one two", "en", "web"), (2, "three", "en", "web")]
    with stop_before_writing(ledger.table):
        ledger.commit("first", [TIKTOKEN_TOKENIZER], documents(spark, rows))
    (tmp_path / "00000001-change-first").mkdir()
    assert ledger.totals().collect() == []
    assert ledger.commit("first", [TIKTOKEN_TOKENIZER], documents(spark, rows))
    assert ledger.commit("second", [TIKTOKEN_TOKENIZER], deleted_ids=ids(spark, 1))
    mtimes_before = get_file_mtimes(tmp_path)
    assert not TokenLedger(spark, str(tmp_path)).commit(
        "first", [TIKTOKEN_TOKENIZER], documents(spark, rows)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert sort_rows_null_safe(
        ledger.totals().collect()
    ) == compute_expected_token_counts(rows[1:])


def test_compaction_preserves_totals_and_committed_batch_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 1)
    ledger = TokenLedger(spark, str(tmp_path))
    for batch_index in range(4):
        rows = [(1, generate_text(batch_index, 9), "en", "web")]
        ledger.commit(f"b{batch_index}", [TIKTOKEN_TOKENIZER], documents(spark, rows))
        assert sort_rows_null_safe(
            ledger.totals().collect()
        ) == compute_expected_token_counts(rows)
    assert len(ledger.table.folders()) == 2
    assert not ledger.commit("b0", [TIKTOKEN_TOKENIZER])


def test_totals_are_tracked_per_tokenizer_version(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [
        (1, generate_text(1, 20), "en", "web"),
        (2, generate_text(2, 30), "en", "web"),
    ]
    updated_rows = [rows[0], (2, "changed", "en", "web")]
    ledger.commit("old", [TIKTOKEN_TOKENIZER], documents(spark, rows))
    ledger.commit("new", [SENTENCEPIECE_TOKENIZER], documents(spark, updated_rows))
    assert sort_rows_null_safe(ledger.totals().collect()) == sort_rows_null_safe(
        compute_expected_token_counts(rows[:1])
        + compute_expected_token_counts(updated_rows, SENTENCEPIECE_TOKENIZER)
    )


def test_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), make_edge_case_rows()[8]]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("odd", [TIKTOKEN_TOKENIZER], documents(spark, rows))
    valid_outcomes = [
        [row for n, row in enumerate(rows) if n not in (5, dropped_index)]
        for dropped_index in (6, 7)
    ]
    assert sort_rows_null_safe(ledger.totals().collect()) in [
        sort_rows_null_safe(compute_expected_token_counts(deduplicated_rows))
        for deduplicated_rows in valid_outcomes
    ]


def test_accepts_empty_batch_and_rejects_invalid_batch_id(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("nothing", [TIKTOKEN_TOKENIZER], documents(spark, []))
    assert ledger.totals().collect() == []
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit("../elsewhere", [TIKTOKEN_TOKENIZER])

"""Streaming jobs match the batch result regardless of micro-batch boundaries or restarts."""

import math
import os
import random
import re
from collections import Counter
from datetime import timedelta
from functools import partial

from papertwine.sources.encoded import stream_landed_files
from papertwine.streaming.feed import (
    BlockGrowthJob,
    IncrementalTfidfJob,
    LatestPapersJob,
)
from papertwine.streaming.ingest import DumpIngestionJob
from papertwine.streaming.job import stream_feed
from papertwine.streaming.matching import CatalogMatchingJob, FeedMatchingJob
from tests import brute_force, made_up
from tests.support import assert_same_rows, papers, stop_before_writing

DELIVERIES = set(made_up.feed())
SHUFFLED_DELIVERIES = random.Random(0).sample(made_up.feed(), len(made_up.feed()))


def run_stream_with_restart(spark, tmp_path, job_factory, deliveries, table_name):
    """Stream deliveries in three batches, interrupting the second once before it writes ``table_name``."""
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    batch_size = math.ceil(len(deliveries) / 3)
    for batch_index in range(3):
        rows = deliveries[batch_index * batch_size : (batch_index + 1) * batch_size]
        made_up.write_table(input_dir / f"{batch_index}.parquet", "paper_feed", rows)
        job = job_factory(spark, job_dir)
        if batch_index == 1:
            with stop_before_writing(getattr(job, table_name)):
                job.catch_up(stream_feed(spark, str(input_dir)))
        job.catch_up(stream_feed(spark, str(input_dir)))
    return job


def get_deliveries_for_side(side):
    return [delivery for delivery in DELIVERIES if delivery.side == side]


def test_keeps_latest_record_per_paper(spark, tmp_path):
    oldest_first = sorted(DELIVERIES, key=lambda d: (d.changed_at, d.delivery_id))
    latest = {(d.side, d.paper_id): d for d in oldest_first}.values()
    job = run_stream_with_restart(
        spark, tmp_path, LatestPapersJob, SHUFFLED_DELIVERIES, "papers"
    )
    assert_same_rows(job.result(), [(*d[1:8], d.delivery_id) for d in latest])


def test_block_growth(spark, tmp_path):
    counts = {}
    for d in DELIVERIES:
        is_late = d.received_at - d.changed_at > timedelta(hours=24)
        counts.setdefault((d.changed_at.date(), d.pub_year), Counter()).update(
            [d.side, is_late]
        )
    assert_same_rows(
        run_stream_with_restart(
            spark, tmp_path, BlockGrowthJob, SHUFFLED_DELIVERIES, "counts"
        ).result(),
        [
            (*key, n["left"], n["right"], n[True])
            for key, n in counts.items()
            if key[1] is not None
        ],
    )


def test_incremental_tfidf_counts_each_distinct_text_once(spark, tmp_path):
    def create_seeded_job(spark, job_dir):
        job = IncrementalTfidfJob(spark, job_dir)
        job.seed(papers(spark, made_up.catalogs()[0]))
        return job

    corpus = set(map(brute_force.text_of, [*made_up.catalogs()[0], *DELIVERIES]))
    doc_freq = Counter(
        term for text in corpus for term in set(re.findall(r"\w\w+", text.lower()))
    )
    assert_same_rows(
        run_stream_with_restart(
            spark, tmp_path, create_seeded_job, SHUFFLED_DELIVERIES, "corpus"
        ).result(),
        [
            (term, n, math.log((1 + len(corpus)) / (1 + n)) + 1)
            for term, n in doc_freq.items()
        ],
    )


def test_links_deliveries_to_opposite_catalog(spark, tmp_path):
    left, right = made_up.catalogs()
    pairs = brute_force.scored_pairs(get_deliveries_for_side("left"), right, 0.9)
    pairs += brute_force.scored_pairs(get_deliveries_for_side("right"), left, 0.9)
    best_scores = {
        (*d[:3], paper.paper_id): s
        for d, paper, s in sorted(pairs, key=lambda pair: pair[2])
    }
    job_factory = partial(
        CatalogMatchingJob, left=papers(spark, left), right=papers(spark, right)
    )
    job = run_stream_with_restart(
        spark, tmp_path, job_factory, SHUFFLED_DELIVERIES, "links"
    )
    assert_same_rows(
        job.result(), [(*link, similarity) for link, similarity in best_scores.items()]
    )


def test_feed_matching_links_across_batches_and_evicts_expired_state(spark, tmp_path):
    sorted_deliveries = sorted(
        made_up.feed(), key=lambda delivery: delivery.received_at
    )
    job = run_stream_with_restart(
        spark,
        tmp_path,
        FeedMatchingJob,
        sorted_deliveries + sorted_deliveries[:30],
        "recent",
    )
    expected = [
        (a.delivery_id, b.delivery_id, a.paper_id, b.paper_id, similarity)
        for a, b, similarity in brute_force.scored_pairs(
            get_deliveries_for_side("left"), get_deliveries_for_side("right"), 0.9
        )
        if abs(a.received_at - b.received_at) <= timedelta(hours=168)
    ]
    assert len(expected) > 10
    assert_same_rows(job.result(), expected)
    retention_cutoff = sorted_deliveries[-1].received_at - job.within - job.disorder
    assert_same_rows(
        job.recent.read(), [d for d in DELIVERIES if d.received_at >= retention_cutoff]
    )


def test_single_file_batches_preserve_links_and_count_late_deliveries(spark, tmp_path):
    def make_delivery(delivery_id, side, title, offset_hours):
        received_at = made_up.START_TIME + timedelta(hours=offset_hours)
        return made_up.Delivery(
            delivery_id, side, *made_up.Paper("p", title), received_at, received_at
        )

    batches = [
        [
            make_delivery(1, "left", "First paper", 0),
            make_delivery(2, "left", "Quite another", 0),
        ],
        [make_delivery(3, "left", "Unrelated", 190)],
        [
            make_delivery(4, "right", "First paper", 168),
            make_delivery(5, "left", "Later still", 900),
        ],
        [make_delivery(6, "right", "Quite another", 1)],
    ]
    (tmp_path / "inbox").mkdir()
    for batch_index, rows in enumerate(batches):
        made_up.write_table(
            path := tmp_path / "inbox" / f"{batch_index}.parquet", "paper_feed", rows
        )
        os.utime(path, (batch_index + 1, batch_index + 1))
    job = FeedMatchingJob(spark, str(tmp_path / "job"))
    job.catch_up(stream_feed(spark, str(tmp_path / "inbox"), max_files=1))
    assert_same_rows(job.result(), [(1, 4, "p", "p", 1.0)])
    assert job.late_deliveries() == 1
    assert_same_rows(job.too_late.read(), batches[-1])


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    dump_files = made_up.dump_files()
    job = DumpIngestionJob(spark, str(tmp_path / "job"))
    landed_files = made_up.write_landing_files(landing_dir, dump_files[::2])
    job.catch_up(stream_landed_files(spark, str(landing_dir), max_files=5))
    landed_files += made_up.write_landing_files(landing_dir, dump_files[1::2])
    with stop_before_writing(job.papers):
        job.catch_up(stream_landed_files(spark, str(landing_dir)))
    job.catch_up(stream_landed_files(spark, str(landing_dir)))
    assert_same_rows(
        job.result(),
        brute_force.filter_selected_papers(brute_force.parse_encoded(landed_files)),
    )
    assert job.quarantine.read().count() == 8

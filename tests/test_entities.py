"""Test match graph operations: connected components, one-to-one links, propagation, splitting."""

import random
from collections import defaultdict

import pytest

from papertwine import one_to_one
from papertwine.operators import assignment, splitting
from papertwine.operators.authors import resolve_authors
from papertwine.operators.components import connected_components
from papertwine.operators.propagation import propagate_by_authors
from papertwine.operators.splitting import split_entities
from papertwine.queries import entities, entities_sql, matching
from papertwine.runtime import create_local_df
from papertwine.sources.datasets import read_table
from tests import brute_force, made_up
from tests.made_up import Paper
from tests.support import assert_same_rows, papers, run_sql


def group_by_entity(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("max_tail_edges", [0, 10**6], ids=["passes only", "with tail"])
def test_components_of_chains_stars_and_random_edges(spark, max_tail_edges):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a BIGINT, b BIGINT"), max_tail_edges
    )
    assert group_by_entity(components_df.collect()) == brute_force.components(edges)


@pytest.mark.parametrize(
    ("seed", "max_tangle_rows"), [(0, 0), (1, 0), (2, 10**6), (3, 10**6)]
)
def test_one_to_one_links_with_ties_and_duplicate_ids(spark, seed, max_tangle_rows):
    rng = random.Random(seed)
    titles = [
        base + "!" * n for base in ("a" * 22, "b" * 22, "c" * 22) for n in range(5)
    ]
    left, right = (
        [Paper(str(rng.randrange(30)), rng.choice(titles)) for _ in range(36)]
        for _ in range(2)
    )
    links_df = one_to_one(
        papers(spark, left), papers(spark, right), max_tangle_rows=max_tangle_rows
    )
    assert_same_rows(links_df, brute_force.greedy_links(left, right))


def test_iterative_matching_converges_on_chain_needing_over_thirty_passes(spark):
    # Each year links two adjacent papers, with slightly lower similarity than the previous year.
    left = [
        Paper(f"{(n + 1) // 2:02}", "t" * (99 - n) + "!", pub_year=n) for n in range(63)
    ]
    right = [Paper(f"{n // 2:02}", "t" * (99 - n) + "?", pub_year=n) for n in range(63)]
    links_df = one_to_one(papers(spark, left), papers(spark, right), max_tangle_rows=0)
    assert_same_rows(links_df, brute_force.greedy_links(left, right))


def test_one_to_one_links_on_edge_case_catalogs(spark, data_dirs):
    expected = brute_force.greedy_links(*made_up.catalogs())
    assert_same_rows(entities.one_to_one_links(spark, data_dirs["odd"]), expected)


def test_matches_propagate_one_coauthor_per_round_until_convergence(spark):
    author_lists = ["A0", *(f"A{n},A{n + 1} " for n in range(26)), "Stranger"]
    left, right = (
        [
            Paper(str(n), "t" * 24 + suffix * 6 * (n > 0), authors, pub_year=n)
            for n, authors in enumerate(author_lists)
        ]
        for suffix in "!?"
    )
    links_df = propagate_by_authors(papers(spark, left), papers(spark, right))
    assert_same_rows(
        links_df.select("left_id", "first_round"), [(str(n), n) for n in range(27)]
    )


def test_propagation_on_edge_case_catalogs(spark, data_dirs):
    expected = brute_force.propagated_links(*made_up.catalogs())
    assert_same_rows(
        matching.propagate_matches_by_authors(spark, data_dirs["odd"]), expected
    )


def test_splits_match_chains_generic_titles_and_multipart_papers(spark):
    left, right = made_up.make_match_chain(20)
    chain = [paper for pair in zip(left, right, strict=True) for paper in pair]
    position_by_id = {paper.paper_id: n for n, paper in enumerate(chain)}
    long_title = "A rather long title about linking records, Part "
    for side in (left, right):
        side += [Paper(venue, "Editorial", None, venue) for venue in ("VLDB", "ICDE")]
        side += [Paper(f"part{n}", f"{long_title}{n}") for n in (1, 2)]
        side += [
            Paper(f"copy{n}", "One paper listed three times" + "." * n)
            for n in range(3)
        ]
    left += [
        Paper(f"e{n}", "Editorial", f"Editor {n}", pub_year=1990 + n) for n in range(3)
    ]

    rows = split_entities(papers(spark, left), papers(spark, right)).collect()
    groups = group_by_entity((row.paper_id, row.group_id) for row in rows)
    sizes = {row.paper_id: (row.entity_size, row.group_size) for row in rows}
    assert [sizes[paper_id] for paper_id in ("VLDB", "ICDE", "part1", "part2")] == [
        (4, 2)
    ] * 4
    assert {
        frozenset({paper_id}) for paper_id in ("VLDB", "ICDE", "part1", "part2")
    } <= groups
    assert sizes["copy0"] == (6, 6)
    group_positions = [
        [position_by_id[paper_id] for paper_id in group]
        for group in groups
        if group <= position_by_id.keys()
    ]
    assert 5 <= len(group_positions) <= 12
    assert all(max(positions) - min(positions) <= 3 for positions in group_positions)


def test_splitting_refines_entities_and_preserves_labeled_matches(spark, data_dirs):
    rows = entities.split_chained_entities(spark, data_dirs["small"]).collect()
    _, unsplit_entities = run_sql(entities_sql.ENTITY_CLUSTERS, data_dirs["small"])
    assert_same_rows([row[:4] for row in rows], unsplit_entities)
    assert all(
        len(ids) == 1
        for ids in group_by_entity((row.entity_id, row.group_id) for row in rows)
    )
    assert max(row.group_size for row in rows) < max(row.entity_size for row in rows)

    rows_by_key = {(row.side, row.paper_id): row for row in rows}
    labels = (
        read_table(spark, data_dirs["small"], "pair_labels")
        .filter("is_match")
        .collect()
    )
    pairs = [
        (
            rows_by_key.get(("left", label.left_id)),
            rows_by_key.get(("right", label.right_id)),
        )
        for label in labels
    ]
    same_group_flags = [
        a.group_id == b.group_id
        for a, b in pairs
        if a and b and a.entity_id == b.entity_id
    ]
    assert sum(same_group_flags) >= 0.95 * len(same_group_flags)


def test_splitting_separates_many_labeled_non_matches(spark, data_dirs):
    rows = entities.split_chained_entities(spark, data_dirs["medium"]).collect()
    rows_by_key = {(row.side, row.paper_id): row for row in rows}
    labels = (
        read_table(spark, data_dirs["medium"], "pair_labels")
        .filter("NOT is_match")
        .collect()
    )
    pairs = [
        (
            rows_by_key.get(("left", label.left_id)),
            rows_by_key.get(("right", label.right_id)),
        )
        for label in labels
    ]
    split_flags = [
        a.group_id != b.group_id
        for a, b in pairs
        if a and b and a.entity_id == b.entity_id
    ]
    assert sum(split_flags) >= 0.4 * len(split_flags) > 0


def test_author_resolution_on_edge_case_catalogs(spark, data_dirs):
    expected = brute_force.resolve_persons(*made_up.catalogs())
    assert_same_rows(entities.resolve_authors(spark, data_dirs["odd"]), expected)


def test_merges_name_variants_and_disambiguates_distinct_authors(spark):
    title = "A long enough title for one changed name not to matter much, really"
    left = [Paper("a", title, "Zoë Müller"), Paper("b", "Other", "Zoe Muller, Al Ray")]
    left += [Paper("c", "Alone", "Zack Muller"), Paper("d", "Twice", "A. Ray, Al Ray,")]
    right = [
        Paper("a", title, "Z. Muller"),
        Paper("e", "Third", "A. RAY, Bo Li, z mu\u0308ller"),
    ]
    resolved_authors = resolve_authors(
        papers(spark, left), papers(spark, right)
    ).collect()
    assert_same_rows(resolved_authors, brute_force.resolve_persons(left, right))
    assert {row.person_id: row.mentions for row in resolved_authors} == {
        "left:a:Zoë Müller": 2,
        "left:b:Zoe Muller": 2,
        "left:b:Al Ray": 2,
        "left:c:Zack Muller": 1,
        "left:d:A. Ray": 2,
        "right:e:Bo Li": 1,
    }


@pytest.mark.parametrize(
    "query",
    [
        entities.one_to_one_links,
        entities.resolve_authors,
        entities.split_chained_entities,
        matching.propagate_matches_by_authors,
    ],
)
def test_empty_catalogs(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).count() == 0

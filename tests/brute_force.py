"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from fractions import Fraction
from functools import cache
from itertools import combinations_with_replacement
from unicodedata import category, normalize


def text_of(paper):
    return f"{paper.title or ''} {paper.authors or ''}"


@cache
def edit_distance(a, b):
    previous = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def edit_similarity(a, b):
    return 1 - Fraction(edit_distance(a, b), max(len(a), len(b))) if a and b else 0


def jaccard(a, b):
    return Fraction(len(set(a) & set(b)), len(set(a) | set(b)) or 1)


def token_jaccard(a, b):
    return jaccard(a.split(), b.split())


def tfidf_cosine(corpus):
    counts = {text: Counter(re.findall(r"\w\w+", text.lower())) for text in corpus}
    doc_freq = Counter(term for tf in counts.values() for term in tf)
    idf = {
        term: math.log((1 + len(counts)) / (1 + n)) + 1 for term, n in doc_freq.items()
    }
    vectors = {
        text: {t: n * idf[t] for t, n in tf.items()} for text, tf in counts.items()
    }

    def cosine(a, b):
        dot = sum(
            weight * vectors[b].get(term, 0) for term, weight in vectors[a].items()
        )
        return dot and dot / math.hypot(*vectors[a].values()) / math.hypot(
            *vectors[b].values()
        )

    return cosine


def char_ngrams(text, length=10):
    return {text[i : i + length] for i in range(len(text or "") - length + 1)}


def same_year_pairs(left, right):
    return [(a, b) for a in left for b in right if a.pub_year == b.pub_year is not None]


def scored_pairs(left, right, threshold):
    """Return ``(left row, right row, edit similarity)`` for same-year pairs meeting ``threshold``."""
    pairs = same_year_pairs(left, right)
    scored = ((a, b, float(edit_similarity(text_of(a), text_of(b)))) for a, b in pairs)
    return [pair for pair in scored if pair[2] >= threshold]


def greedy_links(left, right):
    matched_left = set()
    matched_right = set()
    links = []
    pairs = [
        (-score, a.paper_id, b.paper_id)
        for a, b, score in scored_pairs(left, right, 0.9)
    ]
    for cost, a, b in sorted(pairs):
        if a not in matched_left and b not in matched_right:
            matched_left.add(a)
            matched_right.add(b)
            links.append((a, b, -cost))
    return links


def propagated_links(left, right):
    def get_authors(paper):
        return {name.strip(" ") for name in (paper.authors or "").split(",")} - {""}

    pending = set(scored_pairs(left, right, 0.7))
    accepted, confirmed_authors, links, step = (
        {p for p in pending if p[2] >= 0.9},
        set(),
        {},
        0,
    )
    while accepted:
        for a, b, similarity in accepted:
            confirmed_authors |= get_authors(a) & get_authors(b)
            best_similarity, first_step = links.get((a.paper_id, b.paper_id), (0, step))
            links[a.paper_id, b.paper_id] = max(best_similarity, similarity), first_step
        pending -= accepted
        accepted = {
            p
            for p in pending
            if get_authors(p[0]) & get_authors(p[1]) & confirmed_authors
        }
        step += 1
    return [(*pair, *result) for pair, result in links.items()]


def components(edges):
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)]
        groups.append(frozenset(edge).union(*overlapping))
    return set(groups)


def parse_dump(text, index_first=False):
    """Parse one dump into ``(paper_id, title, authors, venue, pub_year)`` tuples."""

    def parse_year(raw):
        raw = raw.strip()
        return int(raw) if re.fullmatch("[0-9]+", raw) and int(raw) < 2**31 else None

    tags, records = ("#index", "#*", "#@", "#c", "#t"), [{}]
    for line in re.split("\r\n|\r|\n", text):
        line = line if index_first else line.strip()
        if line.startswith("#index") if index_first else not line:
            records.append({})
        for tag in tags:
            is_ignored = index_first and tag == "#t" and parse_year(line[2:]) is None
            if line.startswith(tag) and not is_ignored:
                records[-1][tag] = line[len(tag) :]
    papers = [
        (*(record.get(tag, "") for tag in tags[:4]), parse_year(record.get("#t", "")))
        for record in (records[1:] if index_first else records)
    ]
    return [paper for paper in papers if paper[-1] is not None]


def parse_encoded(files):
    """Parse papers from dump file rows, skipping files that cannot be decoded."""
    papers = []
    for file in files:
        if file["charset_name"] in ("UTF-8", "ISO-8859-1", "UTF-16LE"):
            with suppress(UnicodeDecodeError):
                text = bytes(file["file_bytes"]).decode(file["charset_name"])
                papers += [
                    (file["file_id"], file["side"], *paper)
                    for paper in parse_dump(text)
                ]
    return papers


def filter_selected_papers(papers):
    """Apply the default selection to rows whose last two fields are venue and year."""
    return [
        p
        for p in papers
        if 1995 <= p[-1] <= 2004 and re.search("(?ai)vldb|sigmod", p[-2])
    ]


def resolve_persons(left, right):
    """Resolve author mentions to persons by comparing all pairs of mentions.

    Returns ``(side, paper_id, author_name, person_id, mentions)`` tuples.
    """

    def normalize_name(text):
        letters = (c for c in normalize("NFD", text) if category(c)[0] != "M")
        return "".join(
            letter.lower() if letter.isascii() else letter for letter in letters
        )

    mentions = {
        (side, paper.paper_id, name): (
            normalize_name(name[0]),
            normalize_name(name.split(" ")[-1]),
        )
        for side, papers in (("left", left), ("right", right))
        for paper in papers
        for name in {part.strip(" ") for part in (paper.authors or "").split(",")}
        - {""}
    }
    name_keys = defaultdict(set)
    for mention, key in mentions.items():
        name_keys[mention[:2]].add(key)
    links = {
        ("left", a[0], "right", b[0]) for a, b, _ in scored_pairs(left, right, 0.9)
    }
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(sorted(mentions), 2)
        if mentions[a] == mentions[b]
        and (
            a[:2] == b[:2]
            or a[:2] + b[:2] in links
            or len(name_keys[a[:2]] & name_keys[b[:2]]) > 1
        )
    ]
    return [
        (*mention, min(map(":".join, cluster)), len(cluster))
        for cluster in components(edges)
        for mention in cluster
    ]

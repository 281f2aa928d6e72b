"""Test comment trees, repost clusters, PageRank and community detection against brute force."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from postlake.analytics import authors, discussions
from postlake.analytics.reposts import cluster_reposts
from postlake.operators.clustering import detect_communities
from postlake.operators.components import connected_components
from postlake.operators.pagerank import pagerank
from postlake.runtime.scratch import materialize
from postlake.runtime.session import settings
from postlake.schemas import SOURCE_COMMENT, STORED_POST
from tests.rows import at_hour, comment, make_df, post, values


def groups(node_labels):
    members = defaultdict(list)
    for node, label in node_labels:
        members[label].append(node)
    return sorted(sorted(group) for group in members.values())


def make_reply_pairs(pairs):
    """Yield a parent comment and its reply for each (reply author, parent author) pair."""
    for index, (reply_author, parent_author) in enumerate(pairs):
        yield comment(f"q{index}", author=parent_author)
        yield comment(f"r{index}", author=reply_author, parent_id=f"q{index}")


def solve_exact_pagerank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[nodes.index(target), nodes.index(source)] = weight
    matrix[:, matrix.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.fixture(scope="module")
def thread():
    """Map comment IDs to parent IDs, covering a deep chain, high fan-out, orphans and cycles."""
    rng = random.Random(6)
    parents = {"c0": None, "alone": None} | {f"c{n}": f"c{n - 1}" for n in range(1, 20)}
    for index in range(20, 60):
        parents[f"c{index}"] = "c2" if index % 2 else f"c{rng.randrange(index)}"
    unrooted = {
        "orphan": "gone",
        "below": "orphan",
        "x": "y",
        "y": "x",
        "z": "y",
        "self": "self",
    }
    return parents | unrooted


def path_to_root(parents, node):
    path = [node]
    while parents[path[-1]] is not None:
        if parents[path[-1]] not in parents or parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


def test_comment_depths_resolve_parents_within_same_post(spark, thread, either_size):
    snapshots = [
        comment(node, parent_id=parent, fetched_at=at_hour(1))
        for node, parent in thread.items()
    ]
    snapshots += [
        comment("c5", parent_id=None),
        comment("gone", is_stub=True),
        comment("stray", parent_id="c0", post_id="other"),
    ]
    paths = {node: path_to_root(thread, node) for node in thread} | {"stray": None}

    depths_df = discussions.comment_depths(make_df(spark, SOURCE_COMMENT, snapshots))

    assert values(depths_df, "id", "root_id", "reply_depth") == [
        (node, path[-1], len(path) - 1) if path else (node, None, None)
        for node, path in sorted(paths.items())
    ]


def test_subtree_totals_count_every_descendant_once(spark, thread):
    scores = {
        node: None if index % 7 == 0 else index - 9 for index, node in enumerate(thread)
    }
    subtrees = defaultdict(dict)
    for node in thread:
        for distance, ancestor in enumerate(path_to_root(thread, node) or []):
            subtrees[ancestor][node] = distance
    snapshots = [
        comment(node, parent_id=parent, score=scores[node])
        for node, parent in thread.items()
    ]

    totals_df = discussions.comment_subtree_totals(
        make_df(spark, SOURCE_COMMENT, 2 * snapshots)
    )

    assert values(totals_df) == [
        (
            node,
            list(subtree.values()).count(1),
            len(subtree) - 1,
            sum(scores[member] or 0 for member in subtree),
            max(subtree.values()),
        )
        for node, subtree in sorted(subtrees.items())
    ]


def test_connected_components_labels_long_chain_and_star(spark, as_if_large):
    chain = list(range(40))
    star = list(range(100, 120))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (200, 200),
        (300, None),
    ]

    labels_df = connected_components(make_df(spark, "src int, dst int", edges))

    assert groups(values(labels_df)) == [chain, star]


def test_reposts_cluster_transitively_by_url_and_title(spark):
    posts = [
        post("a", title="Big news!", url="u1", created_utc=3.0),
        post("b", title="BIG news", url="u2", created_utc=2.0, community="dogs"),
        post("c", title=None, url="u2", created_utc=2.0),
        post("d", title="Big news ", url="U2"),
        post("e", title="!?", url=""),
        post("f", title="?!", url=""),
        post("g", title="u1", url=None),
    ]
    actual = values(cluster_reposts(make_df(spark, STORED_POST, posts)))
    assert actual == [(post_id, "b", 3, 2) for post_id in "abc"]


def test_pagerank_matches_exact_solution_with_salted_hub(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("postlake.operators.pagerank._MIN_EDGES_PER_TASK", 50)
    rng = random.Random(7)
    edges = [tuple(rng.sample(range(40), 2)) for _ in range(60)]
    edges += [(0, leaf) for leaf in range(20, 50)] + [(1, 60), (60, 61), (61, 60)]
    weights = Counter(edges)
    rows = [(*edge, weight) for edge, weight in weights.items()]

    ranks_df = pagerank(
        materialize(make_df(spark, "src int, dst int, weight long", rows))
    )

    assert dict(values(ranks_df)) == pytest.approx(
        solve_exact_pagerank(weights), rel=1e-7
    )


def test_influence_excludes_self_replies_and_missing_authors(spark):
    included = [
        ("ann", "bob"),
        ("ann", "bob"),
        ("ann", " "),
        ("bob", "ann"),
        ("Ann", "bob"),
    ]
    excluded = [("ann", "ann"), ("cy", "[deleted]"), (None, "cy"), ("", "cy")]
    snapshots = [
        *make_reply_pairs(included + excluded),
        comment("far", parent_id="q3", post_id="other"),
    ]

    influence_df = authors.compute_author_influence(
        make_df(spark, SOURCE_COMMENT, 2 * snapshots)
    )

    replies_received = dict(values(influence_df, "author", "replies_received"))
    assert replies_received == {"ann": 1, "bob": 3, " ": 1, "Ann": 0}
    influence = dict(values(influence_df, "author", "influence"))
    assert influence == pytest.approx(solve_exact_pagerank(Counter(included)), rel=1e-7)


def test_author_clustering_recovers_cliques_despite_cross_edges(spark):
    cliques = [[f"{prefix}{index}" for index in range(6)] for prefix in "abc"]
    pairs = [pair for clique in cliques for pair in permutations(clique, 2)]
    pairs += [
        ("a0", "b0"),
        ("b0", "c0"),
        ("c0", "a0"),
        ("a1", "[deleted]"),
        ("solo", "solo"),
    ]

    clusters_df = authors.cluster_authors(
        make_df(spark, SOURCE_COMMENT, make_reply_pairs(pairs))
    )

    assert groups(values(clusters_df, "author", "circle")) == cliques
    assert set(values(clusters_df, "circle", "circle_size", "circle_cohesion")) == {
        (label, 6, 60 / 62) for label in ("a0", "b0", "c0")
    }


def test_community_detection_runs_until_no_merge_improves_modularity(spark):
    rng = random.Random(3)
    edges = [
        (n, (n + rng.randint(1, 4)) % 300, 1) for n in range(300) for _ in range(2)
    ]

    result = detect_communities(make_df(spark, "src int, dst int, weight long", edges))
    labels = dict(values(result.rows, "node", "label"))

    volumes = Counter(labels[node] for *endpoints, _ in edges for node in endpoints)
    cut_weights = Counter(
        tuple(sorted((labels[a], labels[b])))
        for a, b, _ in edges
        if labels[a] != labels[b]
    )
    assert all(
        weight <= volumes[a] * volumes[b] / 1200
        for (a, b), weight in cut_weights.items()
    )


def test_community_detection_does_not_broadcast_node_tables(spark):
    cliques = [list(range(start, start + 5)) for start in (0, 5, 10)]
    edges = [(*pair, 1) for clique in cliques for pair in permutations(clique, 2)]
    edges += [(0, 5, 1), (5, 10, 1)]

    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        result = detect_communities(
            make_df(spark, "src int, dst int, weight long", edges)
        )

    assert groups(values(result.rows, "node", "label")) == cliques


def test_skew_handling_does_not_change_detected_communities(spark, request):
    cliques = [
        pair for start in (0, 3, 6) for pair in permutations(range(start, start + 3), 2)
    ]
    star = [(20, leaf) for leaf in (0, 3, 6, *range(21, 29))]
    rows = [(*pair, 1) for pair in [*cliques, *star, (20, 20), (30, 30)]]
    edges_df = make_df(spark, "src int, dst int, weight long", rows)

    baseline = values(detect_communities(edges_df).rows, "node", "label")
    request.getfixturevalue("as_if_large")

    assert values(detect_communities(edges_df).rows, "node", "label") == baseline
    assert groups(baseline) == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
        list(range(20, 29)),
        [30],
    ]

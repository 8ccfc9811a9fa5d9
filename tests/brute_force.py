"""Brute-force reference implementations of the graph algorithms in pure Python."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def author_ids(row: dict) -> list[int]:
    return [
        entry["id"]
        for entry in row["authors"] or []
        if entry and entry["id"] is not None
    ]


def count_author_mentions(rows: list[dict]) -> Counter:
    return Counter(author for row in rows for author in author_ids(row))


def get_authors_by_article(rows: list[dict]) -> dict[int, set]:
    authors = defaultdict(set)
    for row in rows:
        if row["id"] is not None:
            authors[row["id"]].update(author_ids(row))
    return dict(authors)


def get_years_by_article(rows: list[dict]) -> dict[int, int]:
    valid_rows = [row for row in rows if None not in (row["id"], row["year"])]
    return {
        row["id"]: row["year"]
        for row in sorted(valid_rows, key=lambda row: -row["year"])
    }


def get_references_by_article(rows: list[dict]) -> dict[int, set]:
    references = defaultdict(set)
    for row in rows:
        if row["id"] is not None:
            references[row["id"]].update(
                set(row.get("references") or []) - {None, row["id"]}
            )
    return dict(references)


def coauthors(author_sets) -> dict[int, Counter]:
    """Return each author's co-authors with the number of shared articles."""
    weights = {author: Counter() for authors in author_sets for author in authors}
    for authors in author_sets:
        for author, coauthor in permutations(authors, 2):
            weights[author][coauthor] += 1
    return weights


def most_common(counts: Counter) -> set:
    max_count = max(counts.values(), default=0)
    return {key for key, count in counts.items() if count == max_count}


def hops(adjacency: dict, seeds: set) -> dict[int, int]:
    distances, frontier, depth = {}, set(seeds), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier = {dst for src in frontier for dst in adjacency.get(src, ())} - set(
            distances
        )
        depth += 1
    return distances


def components(adjacency: dict) -> dict[int, tuple]:
    component_by_node = {}
    for node in adjacency:
        if node not in component_by_node:
            members = hops(adjacency, {node})
            component_by_node.update(
                dict.fromkeys(members, (min(members), len(members)))
            )
    return component_by_node


def compute_k_core(adjacency: dict, k: int) -> list[tuple]:
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(core & adjacency[node].keys()) < k
    }:
        core -= low_degree_nodes
    return [(n, len(core & adjacency[n].keys()), len(adjacency[n])) for n in core]


def propagate_labels(weights: dict, n_steps: int) -> dict[int, int]:
    labels = {node: node for node in weights}
    for _ in range(n_steps):
        votes_by_node = {node: Counter([label]) for node, label in labels.items()}
        for node, neighbours in weights.items():
            for neighbour, weight in neighbours.items():
                votes_by_node[node][labels[neighbour]] += weight
        labels = {
            node: max(most_common(votes)) for node, votes in votes_by_node.items()
        }
    return labels


def compute_pagerank(references: dict, damping: float = 0.85) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(references)}
    n = len(node_index)
    transition_matrix = np.zeros((n, n))
    for node, targets in references.items():
        dst_indices = [node_index[dst] for dst in targets if dst in node_index] or list(
            range(n)
        )
        transition_matrix[dst_indices, node_index[node]] = 1 / len(dst_indices)
    scores = np.linalg.solve(
        np.eye(n) - damping * transition_matrix, np.full(n, (1 - damping) / n)
    )
    return dict(zip(node_index, scores, strict=True))

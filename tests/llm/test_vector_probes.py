"""The share of links that a search with few lists finds, and the share of vectors it looks at."""

from __future__ import annotations

import numpy as np
import pytest

from flatload.llm import vectors


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def search(count: int, group_radius: float, probes: int = vectors.PROBES) -> tuple[float, float]:
    """Recall against brute force, and the visited part of the table, where a third of it is one group."""
    rng = np.random.default_rng(0)
    x = unit(rng.normal(size=(count, 64)))
    x[: count // 3] = unit(x[0] + group_radius * unit(rng.normal(size=(count // 3, 64))))
    half = count // 2
    x[half:] = unit(x[: count - half] + 0.3 * unit(rng.normal(size=(count - half, 64))))
    index = vectors.Index(x[rng.permutation(count)[:5000]], round(count**0.5), 0.95, probes)
    home, visited = index.visits(x)
    asking = rng.permutation(count)[:500]
    a, b = np.nonzero(x[asking] @ x.T >= 0.95)
    a = asking[a]
    found = visited[a, home[b]] | visited[b, home[a]]
    assert len(a) > 700
    return found.mean(), (visited @ np.bincount(home, minlength=visited.shape[1])).mean() / count


@pytest.mark.parametrize("group_radius", [0.2, 0.5, 1.0])
def test_links_are_found_in_few_lists(group_radius):
    assert search(5000, group_radius)[0] > 0.99


def test_the_visited_part_falls_as_the_table_grows():
    # Few probes, as their number matters only where there are many more lists.
    (recall, small), (more_recall, large) = search(5000, 1.0, 8), search(45_000, 1.0, 8)
    assert min(recall, more_recall) > 0.95 and large < 0.5 * small

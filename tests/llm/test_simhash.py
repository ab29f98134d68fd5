from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import get_final_plan, create_df, read_source_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.components import connected_components
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def brute_force_close_pairs(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate dense and sparse fingerprint clusters by random bit flips, plus unrelated fingerprints."""
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [0, 2**63, 2**64 - 1]
    for size, max_flips in ((500, 2), (200, 5), (200, 8)):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(1, max_flips))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += cluster
    return [value - 2**63 for value in fingerprints]


def test_groups_match_brute_force_reference(corpus):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in corpus]
    roots = reference_component_roots(
        brute_force_close_pairs((value for _, value in fingerprints), 3)
    )
    ids_by_root: dict[int, list[int]] = {}
    for doc_id, value in fingerprints:
        ids_by_root.setdefault(roots.get(value, value), []).extend(
            [] if doc_id is None else [doc_id]
        )
    min_ids = {
        root: min(members, default=None) for root, members in ids_by_root.items()
    }

    docs = with_clashing_columns(documents(corpus), "fingerprint", "group")
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in values(near_duplicate_groups(docs))
    ]
    assert Counter(actual) == Counter(
        (doc_id, value, min_ids[roots.get(value, value)])
        for doc_id, value in fingerprints
    )
    deduplicated = check_and_drop_clashing_columns(drop_near_duplicates(docs))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(min_ids.values())
    assert {tuple(row.values())[:5] for row in deduplicated} <= set(corpus)


@pytest.mark.parametrize(
    ("radius", "tile_size"),
    [(3, 4096), (3, 64), (0, 4096), (1, 2), (2, 4096), (4, 4096), (6, 300)],
)
def test_edges_yield_same_components_as_all_pairs_within_radius(
    radius, tile_size, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    fingerprints = clustered_fingerprints(random.Random(radius))
    edges = values(
        build_fingerprint_edges(
            create_df("fingerprint long", zip(fingerprints)), radius, tile_size
        )
    )
    assert reference_component_roots(edges) == reference_component_roots(
        brute_force_close_pairs(fingerprints, radius)
    )


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs():
    fingerprints = [
        1 << first | 1 << second for first, second in combinations(range(63), 2)
    ]
    edges = build_fingerprint_edges(create_df("fingerprint long", zip(fingerprints)), 3)
    assert (
        edges.count()
        < 4 * len(fingerprints)
        < len(brute_force_close_pairs(fingerprints, 3)) / 10
    )


def test_connected_components_handles_long_chains_and_hubs():
    chain = random.Random(1).sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(9000, leaf) for leaf in range(1000, 4000)],
        (7000, 7000),
        (None, 7001),
    ]
    assert dict(
        values(connected_components(create_df("a long, b long", edges)))
    ) == reference_component_roots(edges[:-1])


def test_drops_near_duplicates_and_keeps_unrelated_text():
    rng = random.Random(2)
    text = random_text(rng, 3000)
    docs = docs_from_texts([random_text(rng, 3000), text.upper(), f"{text} more", text])
    assert values(drop_near_duplicates(docs), "doc_id") == [0, 1]


def test_deduplication_shuffles_texts_once(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _, texts_plan = get_final_plan(
        drop_near_duplicates(docs_from_texts(["a b c", "d e f"]))
    ).split("LeftSemi")
    assert texts_plan[: texts_plan.index("Partial")].count("Exchange") == 1


def test_job_formats_fingerprints_as_hex(spark, small_source):
    assert values(
        jobs.near_duplicate_groups(spark, small_source), "doc_id", "fingerprint"
    ) == [
        (row["doc_id"], f"{reference_simhash(row['text']):016x}")
        for row in read_source_rows(small_source, "documents")
    ]

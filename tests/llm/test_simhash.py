"""Tests for SimHash grouping against a brute-force, all-pairs fingerprint comparison."""

import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, read_stored_rows
from thermoscope.llm import jobs
from thermoscope.llm.components import find_connected_components
from thermoscope.llm.simhash import (
    BLOCK_ROWS,
    CountGrid,
    link_similar_fingerprints,
    find_pairs_within_radius,
    drop_near_duplicates,
    group_near_duplicates,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def propagate_min_labels(
    fingerprints: np.ndarray, labels: np.ndarray, radius: int = 3
) -> np.ndarray:
    is_linked = (
        np.bitwise_count(fingerprints.view("u8")[:, None] ^ fingerprints.view("u8"))
        <= radius
    )
    while (
        (new_labels := np.where(is_linked, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


def brute_force_simhash_groups(rows: list[tuple]) -> Counter:
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    ids = np.array([2**62 if doc_id is None else doc_id for doc_id, _ in rows])
    components = [
        None if c == 2**62 else c
        for c in propagate_min_labels(fingerprints, ids).tolist()
    ]
    return Counter(
        zip([doc_id for doc_id, _ in rows], fingerprints.tolist(), components)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    base_words = random_text(rng, 400).split()
    duplicate_text = random_text(rng, 30)
    near_duplicates = [
        " ".join([*base_words[:i], "edit", *base_words[i:]]) for i in range(0, 400, 8)
    ]
    texts = [
        *near_duplicates,
        *[duplicate_text] * 60,
        duplicate_text.upper(),
        *(random_text(rng, 20) for _ in range(60)),
    ]
    return [
        *enumerate([*texts, random_text(rng, 70_000), "two words"]),
        *EDGE_CASE_ROWS,
    ]


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark, rows):
    grouped_rows = group_near_duplicates(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    )
    assert actual == brute_force_simhash_groups(rows)
    assert len({row.fingerprint for row in grouped_rows if row.component_id == 0}) > 3


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = {
        (i, bits)
        for i, bits, component in brute_force_simhash_groups(rows)
        if i == component
    }
    assert Counter(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == Counter(representatives)


def test_simhash_job_matches_brute_force_on_full_export(spark, export_dir):
    expected = brute_force_simhash_groups(
        read_stored_rows(export_dir, "documents", "doc_id", "text")
    )
    actual = map(tuple, jobs.simhash_near_dedup(spark, export_dir).collect())
    assert sorted(actual) == sorted(
        (i, f"{bits:016x}", group) for i, bits, group in expected
    )


@pytest.mark.parametrize("n_segments, radius", [(1, 3), (5, 2), (16, 3)])
def test_grid_preserves_links_at_max_hamming_distance(
    spark, monkeypatch, n_segments, radius
):
    monkeypatch.setattr(
        CountGrid, "sized_for", lambda *_: CountGrid(n_segments, radius)
    )
    rng, fingerprints = random.Random(2), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(6):
            fingerprints.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), radius + (rng.random() < 0.3))
            )
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    links = link_similar_fingerprints(
        fingerprints_df, radius, tile_rows=2, block_rows=4
    )
    roots = dict(find_connected_components(links).collect())
    expected = propagate_min_labels(fingerprints, fingerprints, radius).tolist()
    assert [roots.get(value, value) for value in fingerprints.tolist()] == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
@pytest.mark.parametrize("tile_rows", [1, 8, 512])
def test_tiled_search_finds_each_pair_within_radius_once(radius, tile_rows):
    rng = random.Random(4)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))] * 40
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in centres
    )
    fingerprints = np.unique(
        np.array([c ^ mask for c, mask in zip(centres, flip_masks)], np.uint64)
    )
    blocks = [
        fingerprints[np.bitwise_count(fingerprints) == n]
        for n in np.unique(np.bitwise_count(fingerprints))
    ]
    actual = [
        tuple(pair)
        for left_block, right_block in product(blocks, repeat=2)
        for links in find_pairs_within_radius(
            left_block, right_block, [(0, 64)], radius, tile_rows
        )
        for pair in links.T.tolist()
    ]
    all_pairs = product(fingerprints.tolist(), repeat=2)
    assert sorted(actual) == [
        (a, b) for a, b in all_pairs if (a ^ b).bit_count() <= radius
    ]


def test_grid_pairs_only_nearby_popcounts_and_scales_with_input_size(spark):
    cells = spark.range(20, 30).select(
        F.col("id").alias("cell"), F.lit(2).alias("n_blocks")
    )
    pairs = CountGrid(1, 3).block_pairs(cells).collect()
    assert Counter(pair.other_cell - pair.cell for pair in pairs) == {
        0: 30,
        1: 36,
        2: 32,
        3: 28,
    }
    assert [len(CountGrid.sized_for(10**n, 3, 512).segments) for n in (3, 6, 10)] == [
        1,
        4,
        12,
    ]
    assert len(CountGrid.sized_for(10**10, 3, BLOCK_ROWS).steps) < 300


def test_connected_components_of_chain_and_star_graphs_across_shards(spark):
    chain = random.Random(3).sample(range(100), 100)
    pairs = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 1_200))]
    links = pa.table({"node": list(map(max, pairs)), "parent": list(map(min, pairs))})
    roots = find_connected_components(
        spark.createDataFrame(links), links_per_task=60
    ).collect()
    assert len(roots) == 301
    assert all(root == (0 if node < 100 else 1_000) for node, root in roots)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

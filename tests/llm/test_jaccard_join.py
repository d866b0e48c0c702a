"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapmart.llm import jaccard_cells, shingles
from snapmart.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from snapmart.llm.set_relations import (
    SetIndex,
    JaccardThreshold,
    find_similar_pairs,
    find_candidate_entries,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    ascii_lower,
    split_words,
)
from tests.rows import collect_multiset, settings

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows, width, similarity):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(split_words(ascii_lower(text))) for _, text in rows]
    groups, link_counts = list(range(len(rows))), Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(left) + len(right) - overlap
        ):
            link_counts.update((i, j))
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (r[0], g) for r, g in zip(rows, groups) if r[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return Counter(
        (
            doc_id,
            len(shingle_sets[index]),
            min_id_by_group.get(groups[index]),
            link_counts[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate texts by successive random edits, so that many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 12)
    for length, num_variants in [
        (2, 5),
        (7, 8),
        (20, 20),
        (45, 20),
        (120, 130),
        (400, 25),
        (6000, 4),
    ]:
        variants = [generate_words(rng, length)]
        for _ in range(num_variants):
            words = list(rng.choice([variants[0], *variants[-3:]]))
            for _ in range(rng.randint(0, 1 + length // 70)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = generate_words(rng, 1)
            variants.append(words)
        texts += [words + boilerplate * (rng.random() < 0.3) for words in variants]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "similarity", "tile_side", "frequent_from"),
    [(3, 0.9, 512, 1024), (5, 0.8, 7, 130), (1, 0.5, 40, 130)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, similarity, tile_side, frequent_from
):
    monkeypatch.setattr(shingles, "_FREQUENT_EXCESS", frequent_from)
    rows = generate_near_duplicates(width)
    rows += [
        (1000 + doc_id, text.upper()) for doc_id, text in rows[:60]
    ] + EDGE_CASE_ROWS
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        with_counts, without_counts = (
            find_near_duplicate_groups(
                documents(spark, rows), width, similarity, count_links, tile_side, 16
            )
            for count_links in (True, False)
        )
    assert collect_multiset(with_counts, *RESULT_COLUMNS) == brute_force_components(
        rows, width, similarity
    )
    assert collect_multiset(without_counts, *RESULT_COLUMNS[:3]) == collect_multiset(
        with_counts, *RESULT_COLUMNS[:3]
    )


def test_work_scales_linearly_with_near_duplicate_group_size(spark, monkeypatch):
    original_compare = jaccard_cells._compared
    tile_sizes = []

    def record_tile_sizes(tiles, *args):
        tile_sizes.extend(
            count for *_, count in tiles.groupBy("cell", "tile").count().collect()
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_cells, "_compared", record_tile_sizes)
    text = " ".join(generate_words(random.Random(0), 60))
    rows = [(doc_id, f"{text} page{doc_id}") for doc_id in range(20_000)]
    assert collect_multiset(
        find_near_duplicate_groups(documents(spark, rows)), "component_id"
    ) == {(0,): len(rows)}
    assert sum(tile_sizes) < 2 * len(rows)
    assert max(tile_sizes) < 200


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_words(random.Random(0), 200)
    lengths = {4: 102, 3: 92, 2: 83, 1: 74}
    rows = [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()]
    result = find_near_duplicate_groups(
        documents(spark, rows), 3, 0.9, count_links=True
    )
    assert set(collect_multiset(result, *RESULT_COLUMNS)) == {
        (4, 100, 2, 1),
        (3, 90, 2, 2),
        (2, 81, 2, 1),
        (1, 72, 1, 0),
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(0), 100))
    df = documents(
        spark, [*EDGE_CASE_ROWS, (7, text), (3, f"{text} more"), (None, text)]
    )
    expected_rows = [*dict.fromkeys(EDGE_CASE_ROWS), (3, f"{text} more")]
    result = drop_near_duplicates(df)
    assert result.columns == df.columns
    assert collect_multiset(result) == collect_multiset(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


ENTRY_STRATEGY = st.tuples(st.integers(0, 2), st.integers(40, 56), st.integers(0, 12))


@given(st.lists(ENTRY_STRATEGY, min_size=1), st.sampled_from([0.8, 0.9]))
def test_block_skipping_keeps_exactly_the_entries_in_candidate_pairs(
    entries, similarity
):
    threshold = JaccardThreshold.of(similarity)
    elements, sizes, positions = np.array(sorted(entries, key=lambda entry: entry[0])).T
    size_mask = sizes[None, :] <= threshold.largest_partner(sizes, positions)[:, None]
    pair_mask = (
        size_mask
        & size_mask.T
        & (elements == elements[:, None])
        & ~np.eye(len(sizes), dtype=bool)
    )
    candidates = find_candidate_entries(elements, sizes, positions, threshold)
    assert sorted(candidates) == np.flatnonzero(pair_mask.any(axis=1)).tolist()


def test_similar_set_reads_posting_lists_only_for_differing_elements(monkeypatch):
    sets = [np.arange(start, start + 100, dtype=np.uint64) for start in (0, 2, 7, 500)]
    index, lookup_sizes = SetIndex(sets), []
    original_lookup = index.holders
    monkeypatch.setattr(
        index,
        "holders",
        lambda elements: lookup_sizes.append(len(elements))
        or original_lookup(elements),
    )
    match_matrix = [
        row.tolist()
        for row in find_similar_pairs(sets, index, JaccardThreshold.of(0.9))
    ]
    assert np.array_equal(
        match_matrix, [[1, 1, 0, 0], [1, 1, 1, 0], [0, 1, 1, 0], [0, 0, 0, 1]]
    )
    assert lookup_sizes == [100, 2, 2, 5, 5, 100]

"""Tests for the edit-distance join, checked against all-pairs Levenshtein distance."""

import cProfile
import pstats
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    brute_force_components,
    table,
)
from tillwise.llm import line_candidates, line_dedup
from tillwise.llm.buckets import TileSize
from tillwise.llm.edit_distance import EditDistanceMatcher
from tillwise.llm.line_dedup import (
    LINE_TILE,
    drop_duplicate_lines,
    remove_lines,
    find_duplicate_lines,
)
from tillwise.llm.line_sketches import SketchFilter, sketch_lines


def distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def apply_random_edits(line, n_edits, rng):
    """Return the line with up to ``n_edits`` synthetic typos."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        n_deleted = rng.randint(0, 1)
        line = line[:pos] + rng.choice(["", "a", "é", "🙂"]) + line[pos + n_deleted :]
    return line


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abé", max_size=12), min_size=1, max_size=12), st.integers(0, 6)
)
def test_banded_matcher_agrees_with_full_levenshtein(lines, max_edits):
    left, right = np.indices([len(lines)] * 2).reshape(2, -1)
    expected = [
        distance(lines[i], lines[j]) <= max_edits
        for i, j in zip(left, right, strict=True)
    ]
    assert EditDistanceMatcher(lines, max_edits)(left, right).tolist() == expected


def test_max_band_width_fits_in_machine_word():
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(0, 12), n_edits, rng)
        for n_edits in range(0, 60, 2)
    ]
    expected = [distance(lines[0], line) <= 31 for line in lines]
    indices = np.arange(len(lines))
    assert EditDistanceMatcher(lines, 31)(0 * indices, indices).tolist() == expected
    assert not all(expected)


@pytest.mark.parametrize("letters", [2, 300, 70_000])
def test_applies_per_pair_edit_limit_for_any_alphabet_size(letters):
    rng = random.Random(letters)
    alphabet = [chr(0x10000 + offset) for offset in range(letters)]
    line = "".join(rng.choices(alphabet, k=170))
    lines = [apply_random_edits(line, n_edits, rng) for n_edits in range(10)]
    lines += [
        line + letter * 11 for letter in alphabet[:: 2**8 if letters < 2**16 else 2**16]
    ]
    limits = [rng.randint(0, 10) for _ in lines]
    left, right = np.triu_indices(len(lines))
    expected = [
        distance(lines[i], lines[j]) <= min(limits[i], limits[j])
        for i, j in zip(left, right, strict=True)
    ]
    matcher = EditDistanceMatcher([*lines, "".join(alphabet)], np.array([*limits, 0]))
    assert matcher(left, right).tolist() == expected


def test_matcher_skips_identical_text_in_chunks():
    shared_text = generate_text(0, 20_000, line_words=20_000)[:20_000]
    matcher = EditDistanceMatcher(
        [f"a{shared_text}a", f"b{shared_text}b", f"{'b' * 6}{shared_text}{'b' * 6}"], 10
    )
    with cProfile.Profile() as profile:
        is_match = matcher(np.array([0, 0, 1]), np.array([1, 2, 2]))
    assert is_match.tolist() == [True, False, True]
    assert pstats.Stats(profile).total_calls < len(shared_text) / 4


@pytest.mark.parametrize(
    ("max_edits", "tile"), [(2, LINE_TILE), (2, TileSize(2, 3)), (3, TileSize(4, 9))]
)
def test_duplicate_clusters_match_brute_force(spark, max_edits, tile):
    rng, lines = random.Random(max_edits), []
    for group_id in range(70):
        line = "".join(rng.choices("abé", k=rng.randint(8, 16)))
        line = f"stock {line}" if group_id % 2 else line
        lines += [
            line,
            *(
                apply_random_edits(line, rng.randint(0, max_edits + 1), rng)
                for _ in range(3)
            ),
        ]
    rng.shuffle(lines)

    def are_duplicates(i, j):
        min_length, max_length = sorted([len(lines[i]), len(lines[j])])
        is_candidate = min_length >= 10 and max_length - min_length <= max_edits
        return (
            lines[i] == lines[j]
            or is_candidate
            and distance(lines[i], lines[j]) <= max_edits
        )

    roots = brute_force_components(range(len(lines)), are_duplicates)
    documents_df = table(
        spark, [(i // 5, "\n".join(lines[i : i + 5])) for i in range(0, 280, 5)]
    )
    duplicates_df = find_duplicate_lines(
        documents_df, max_edits, min_near_chars=10, tile=tile
    )
    assert collect_multiset(
        duplicates_df, "doc_id", "line_no", "first_doc_id", "first_line_no", "exact"
    ) == Counter(
        (*divmod(i, 5), *divmod(root, 5), lines[i] == lines[root])
        for i, root in roots.items()
        if i != root
    )


def test_removes_long_line_with_one_word_replaced(spark):
    # The lines and replacement words are synthetic.
    rows = []
    for length in (80, 99, 200, 572, 5000):
        line = generate_text(length, length, line_words=length)[:length]
        for i, word in enumerate(["", "X" * 10, "Y" * 11]):
            rows.append((10 * length + i, line[:30] + word + line[30 + len(word) :]))
    deduped_df = drop_duplicate_lines(table(spark, rows))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        row for row in rows if "X" not in row[1]
    )


@pytest.mark.parametrize("tile", [LINE_TILE, TileSize(1, 64)])
def test_edit_limit_depends_on_shorter_line_length(spark, tile):
    rng = random.Random(0)
    pairs = []
    alphabet = "abcdefghijklmnopqrstuvwxyzé"

    def get_edit_limit(length):
        return (
            10
            if length >= 80
            else 7 if length >= 60 else 5 if length >= 40 else 2 * (length >= 20)
        )

    for length in [20, 25, 39, 40, 50, 59, 60, 79, 80, 82, 85, 99, 100, 125] * 20:
        prefix = "a stock phrase " if length >= 80 else ""
        line = prefix + "".join(rng.choices(alphabet, k=length - len(prefix)))
        pairs.append(
            (
                line,
                apply_random_edits(
                    line, get_edit_limit(length) + rng.randint(0, 3), rng
                ),
            )
        )
    expected_ids = [
        i
        for i, pair in enumerate(pairs)
        if distance(*pair) <= get_edit_limit(min(map(len, pair)))
    ]

    duplicates_df = find_duplicate_lines(
        table(spark, list(enumerate(map("\n".join, pairs)))), tile=tile
    )
    assert collect_multiset(
        duplicates_df, "doc_id", "line_no", "first_doc_id"
    ) == Counter((i, 1, i) for i in expected_ids)
    assert 0 < len(expected_ids) < len(pairs)


def test_finds_duplicates_when_edits_shift_segments(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        # Synthetic data: ten widely spaced edits, with insertions followed by deletions.
        line = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([80, 99, 100]))
        )
        edited_chars = list(line)
        n_insertions = rng.randint(5, 10)
        for edit_index, segment in reversed(
            list(enumerate(sorted(rng.sample(range(11), 10))))
        ):
            pos = segment * len(line) // 11 + rng.randrange(7)
            edited_chars[pos] = f"#{line[pos]}" if edit_index < n_insertions else ""
        rows.append((doc_id, f"{line}\n{''.join(edited_chars)}"))
    duplicates_df = find_duplicate_lines(table(spark, rows))
    assert collect_multiset(duplicates_df, "doc_id", "line_no") == Counter(
        (doc_id, 1) for doc_id, _ in rows
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 300), st.integers(0, 31), st.integers(0, 10**6))
def test_sketch_filter_has_no_false_negatives(length, n_edits, seed):
    rng = random.Random(seed)
    line = "".join(rng.choices("abcdefgh é🙂", k=length))
    lines = [line, apply_random_edits(line, n_edits, rng)]
    code_points = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), "<u4")
    sketches = sketch_lines(
        code_points, np.array([0, length + 1]), np.array(list(map(len, lines)))
    )
    sketch_filter = SketchFilter(sketches, np.full(2, distance(*lines)))
    left, _ = sketch_filter.by_outlines(
        *sketch_filter.by_counts(np.array([0, 1]), np.array([1, 0]))
    )
    assert left.tolist() == [0, 1]


def test_only_near_duplicates_reach_text_comparison_once_each(spark, monkeypatch):
    # Synthetic data: all lines share their leading segments; only the last two are near-duplicates.
    rng = random.Random(0)
    compared_lines = []
    original_link = line_dedup.link_within_buckets
    lines = [
        "a stock phrase " + "".join(rng.choices("abcdefghijklmnop", k=95))
        for _ in range(50)
    ]
    lines.append(lines[-1][:-1] + "!")

    def link_spy(members_df, *args):
        compared_lines.extend(row.line for row in members_df.collect())
        return original_link(members_df, *args)

    monkeypatch.setattr(line_dedup, "link_within_buckets", link_spy)
    duplicates_df = find_duplicate_lines(table(spark, list(enumerate(lines))))
    assert collect_multiset(duplicates_df, "doc_id", "first_doc_id") == Counter(
        [(50, 49)]
    )
    assert sorted(compared_lines) == sorted(lines[-2:])


def test_near_duplicates_are_not_compared_for_every_shared_segment(spark, monkeypatch):
    # Synthetic data: 110 variants of each of ten lines, each with a different character replaced.
    rng = random.Random(0)
    candidate_counts = []
    original_link = line_dedup.link_within_buckets
    base_lines = ["".join(rng.choices("abcdefghijklmnop", k=110)) for _ in range(10)]
    lines = [
        f"{line[:pos]}#{line[pos + 1 :]}" for line in base_lines for pos in range(110)
    ]

    def link_spy(members_df, *args):
        candidate_counts.append(members_df.count())
        return original_link(members_df, *args)

    monkeypatch.setattr(line_dedup, "link_within_buckets", link_spy)
    duplicates_df = find_duplicate_lines(table(spark, list(enumerate(lines))))
    expected = Counter((i, i - i % 110) for i in range(len(lines)) if i % 110)
    assert collect_multiset(duplicates_df, "doc_id", "first_doc_id") == expected
    assert candidate_counts[0] < 4 * len(lines)


def test_length_counts_code_points_and_only_ascii_whitespace_is_blank(spark):
    rows = [
        (1, f"{'🙂' * 19}\n{'🙂' * 18}é"),
        (2, f"{'🙂' * 20}\n{'🙂' * 19}é"),
        (3, " \t\v\f\r\n \t\v\f\r\n\N{NO-BREAK SPACE}\n\N{NO-BREAK SPACE}"),
    ]
    duplicates_df = find_duplicate_lines(
        table(spark, rows).repartitionByRange(3, "doc_id")
    )
    assert collect_multiset(duplicates_df, "doc_id", "line_no") == Counter(
        [(2, 1), (3, 3)]
    )


def test_finds_all_duplicates_across_passes_and_skewed_buckets(spark, monkeypatch):
    rng = random.Random(0)
    rows = []
    plans = []
    original_plan = line_candidates._plan
    for doc_id in range(1100):
        # Synthetic data: base lines share their first segment; all but one segment get one edit.
        line = "a stock" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=73))
        edit_positions = rng.sample([3, 9, 16, 23, 30, 37, 49, 56, 63, 70, 77], 10)
        edited_line = "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(line)
        )
        rows.append((doc_id, f"{line}\n{edited_line}"))

    def plan_spy(*args):
        plans.append(original_plan(*args))
        return plans[-1]

    monkeypatch.setattr(line_candidates, "SMALL_PASS_BYTES", 2**20)
    monkeypatch.setattr(line_candidates, "_plan", plan_spy)
    duplicates_df = find_duplicate_lines(table(spark, rows), tile=TileSize(16, 256))
    assert collect_multiset(
        duplicates_df, "doc_id", "line_no", "first_doc_id"
    ) == Counter((i, 1, i) for i, _ in rows)
    assert len(plans[0].passes) > 1
    assert len(plans[0].spread) > 0


@pytest.mark.parametrize("max_edits", [-1, 10, {0: 2, 100: 32}, {0: 3, 40: 2}])
def test_rejects_invalid_max_edits(no_documents, max_edits):
    with pytest.raises(ValueError, match="max_edits"):
        find_duplicate_lines(no_documents, max_edits)


def test_removes_later_duplicates_but_keeps_blank_and_distinct_short_lines(spark):
    notice = "All rights reserved by the authors."
    rows = [
        (2, f"own\n\n{notice}!\nYes.\n\nNo.\nown"),
        (1, f"{notice}\n\nYes.\nNo!"),
        (3, notice.replace("rights", "rites")),
    ]
    documents_df = table(spark, rows).selectExpr("*", "0 AS removed")
    deduped_df = remove_lines(documents_df, find_duplicate_lines(documents_df))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, "own\n\n\nNo."), *rows[1:]]
    )


def test_preserves_columns_and_removes_duplicate_texts_in_edge_case_rows(odd_documents):
    deduped_df = drop_duplicate_lines(odd_documents)
    duplicates = Counter([(5, generate_text(1, 120)), (None, generate_text(1, 120))])
    assert collect_multiset(deduped_df) <= collect_multiset(odd_documents)
    assert (
        collect_multiset(deduped_df, "doc_id", "text")
        == Counter(make_edge_case_rows()) - duplicates
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_duplicate_lines(no_documents).collect() == []

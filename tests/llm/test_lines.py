"""Tests for exact and fuzzy line deduplication."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from voltmere.llm import lines
from voltmere.llm.edits import edit_distance, is_within_edit_distance


@given(st.text("abé", max_size=130), st.text("abé", max_size=130))
@settings(deadline=None, database=None)
def test_edit_distance(left, right):
    distance = plain.levenshtein(left, right)
    assert edit_distance(left, right) == distance
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_bounded_edit_distance_scales_to_long_lines():
    line = generate_text(random.Random(1), 300_000)
    edited_words = replace_random_words(random.Random(2), line, 300).split()[50:]
    assert is_within_edit_distance(line.split(), edited_words, 1000)


def is_similar(a: tuple[bytes, ...], b: tuple[bytes, ...]) -> bool:
    if max(len(a), len(b)) < 5:
        a = b" ".join(a).decode()
        b = b" ".join(b).decode()
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def deduplicate_lines(rows: list[tuple]) -> dict:
    first_seen = {}
    lines_by_doc = {i: (text or "").split("\n") for i, text in sorted(rows)}
    for doc_id, doc_lines in lines_by_doc.items():
        for line_no, line in enumerate(doc_lines):
            first_seen.setdefault(lines.normal_form(line.encode()), (doc_id, line_no))
    normalized_lines = [normalized for normalized in first_seen if normalized]
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(normalized_lines, 2)
        if is_similar(a, b)
    ]
    retained_positions = set(
        plain.components(map(first_seen.get, normalized_lines), edges).values()
    )
    assert len(retained_positions) < len(normalized_lines) - 20
    return {
        doc_id: text
        and "\n".join(
            line
            for line_no, line in enumerate(lines_by_doc[doc_id])
            if (doc_id, line_no) in retained_positions
            or not lines.normal_form(line.encode())
        )
        for doc_id, text in rows
    }


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(3)
    common_lines = [generate_text(rng, n_words) for n_words in (3, 12, 40, 40, 90, 600)]
    all_lines = [
        *common_lines * 20,
        *(
            replace_random_words(rng, line, rng.randint(1, 2))
            for line in common_lines * 15
        ),
    ]
    all_lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(150)] + [
        "",
        "---",
    ] * 10
    rng.shuffle(all_lines)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *("\n".join(all_lines[i::60]) for i in range(60))],
            start=-3,
        )
    )
    deduped_df = lines.remove_repeated_lines(documents(spark, rows))
    assert collect_by_doc_id(deduped_df, "text") == deduplicate_lines(rows)


def test_ignores_case_and_punctuation_but_not_word_order(spark):
    rows = [
        (2, "ÉTÉ: all rights — reserved!\n\nmine alone\n***"),
        (1, "Été, all rights reserved.\n\nété all  rights reserved"),
        (3, "reserved rights all été"),
        (4, "Mine alone"),
    ]
    deduped_df = lines.remove_repeated_lines(documents(spark, rows))
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "n_removed") == {
        1: ("Été, all rights reserved.\n", 2, 1),
        2: ("\nmine alone\n***", 2, 1),
        3: ("reserved rights all été", 1, 0),
        4: ("", 1, 1),
    }


def test_removes_most_lines_differing_by_one_word(spark):
    rng = random.Random(4)
    originals = [generate_text(rng, rng.randint(12, 40)) for _ in range(300)]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(rng, line, 1) for line in originals),
    ]
    n_removed = collect_by_doc_id(
        lines.remove_repeated_lines(documents(spark, enumerate(texts))), "n_removed"
    )
    assert n_removed[0] == 0 and n_removed[1] > 0.85 * len(originals)


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_removes_all_lines_meeting_similarity_threshold(spark, percent):
    rng = random.Random(percent)
    # Synthetic lines, plus near duplicates with words deliberately replaced.
    originals = [generate_text(rng, n_words) for n_words in (20, 40, 100) * 100]
    near_duplicates = [
        replace_random_words(rng, line, len(line.split()) * (100 - percent) // 100)
        for line in originals
    ]
    rows = enumerate(["\n".join(originals), "\n".join(near_duplicates)])
    assert collect_by_doc_id(
        lines.remove_repeated_lines(documents(spark, rows)), "n_removed"
    ) == {0: 0, 1: 300}


def test_lines_under_five_words_use_character_edit_distance(spark):
    # Expected number of removed lines per synthetic text. Misspellings are intentional.
    expected_counts = {
        "Copyright 2023 Acme Corp\nCopyright 2024 Acme Corp": 1,
        "Unsubscribe\nUnsubscribed": 1,
        "Sign up today\nSignup today": 1,
        "привет\nпривед": 1,
        "read the whole story here\nread the whole storm\nread the whole story": 2,
        "дома\nдама\n𐐨𐐩𐐪𐐫\n𐐨𐐩𐐪𐐬": 0,
        "back to top\nback to index": 0,
        "hello\nh e l l o": 0,
    }
    deduped_df = lines.remove_repeated_lines(
        documents(spark, enumerate(expected_counts))
    )
    assert collect_by_doc_id(deduped_df, "n_removed") == dict(
        enumerate(expected_counts.values())
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, pairs_tested):
    rows = [
        (n, f"This entry was posted by u{n} in f{n} under the tag t{n}")
        for n in range(4000)
    ]
    deduped_df = lines.remove_repeated_lines(documents(spark, rows))
    assert set(collect_by_doc_id(deduped_df, "n_removed").values()) == {0}
    assert 1000 < sum(pairs_tested) < 8 * len(rows)

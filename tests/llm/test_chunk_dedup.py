import random
import string

import numpy as np
import pytest

from ledgerwatch.llm import chunk_dedup
from ledgerwatch.llm.chunk_dedup import (
    Chunker,
    compute_gear_hashes,
    remove_repeated_passages,
)
from ledgerwatch.llm.spans import between
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PASSAGE = generate_text(51, "passage")


def to_code_points(text):
    return np.array([*map(ord, text)], np.uint32)


def generate_short_words(rng, count, max_length):
    lengths = [rng.randint(1, max_length) for _ in range(count)]
    return " ".join(
        "".join(rng.choices(string.ascii_letters, k=length)) for length in lengths
    )


def pad_with_random_text(rng, passage):
    prefix, suffix = (
        generate_short_words(rng, rng.randint(1, 20), 6) for _ in range(2)
    )
    return f"{prefix} {passage} {suffix}"


def test_rolling_hash_matches_gear_recurrence():
    rolling_hash, expected = 0, []
    for character in PASSAGE:
        rolling_hash = (
            (rolling_hash << 1) + int(chunk_dedup._GEAR_TABLE[ord(character)])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(to_code_points(PASSAGE)).tolist() == expected


def test_chunks_vary_within_size_limit_and_are_stable_after_insertion():
    def split_into_chunks(text):
        boundaries = Chunker().cuts(to_code_points(text))
        return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]

    text = generate_text(2000, 1)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}inserted{text[5000:]}")
    sizes = set(map(len, before))
    assert (
        "".join(before) == text
        and len(sizes) > 30
        and max(sizes) <= Chunker().max_chunk
    )
    assert len(set(before) - set(after)) <= 4


def test_removes_only_repeated_passages_from_later_documents(spark, either_size):
    rng = random.Random(1)
    passages = [
        generate_text(60, seed)[: Chunker().certain_chars] for seed in range(20)
    ]
    rows = [
        (
            n,
            generate_text(rng.randrange(40), f"head {n}")
            + passages[n % 20]
            + generate_text(9, f"tail {n}"),
        )
        for n in range(1, 101)
    ]
    rows += [(n, f"{generate_text(80, n)} {PASSAGE[:110]}") for n in range(101, 120)]
    texts_by_id = dict(rows)
    for doc_id, text, removed in remove_repeated_passages(
        make_texts_df(spark, rows[::-1])
    ).collect():
        original = texts_by_id[doc_id]
        earlier_text = "\n".join(texts_by_id[n] for n in range(1, doc_id))
        assert bool(removed) == (20 < doc_id <= 100)
        assert all(original[start:end] in earlier_text for start, end in removed)
        assert text == "".join(
            original[start:end] for start, end in between(removed, len(original))
        )
        assert set(text.split()) <= set(original.split())


@pytest.mark.parametrize("longest", [1, 2, 4, 6, 9])
def test_copies_of_51_word_passage_share_a_digest(longest):
    rng = random.Random(longest)
    for _ in range(300):
        passage = generate_short_words(rng, 51, longest)
        first, second = (
            set(Chunker().digests(pad_with_random_text(rng, passage))[2])
            for _ in range(2)
        )
        assert first & second
    assert Chunker().certain_words <= 51


def test_removes_passages_of_short_words_but_keeps_short_phrases(spark):
    rng = random.Random(1)
    passages = [
        generate_short_words(rng, count, 1 + n % 4)
        for count in (51, 20)
        for n in range(12)
    ]
    rows = [
        (n, pad_with_random_text(rng, passage))
        for n, passage in enumerate(passages * 2)
    ]
    for doc_id, _, removed in remove_repeated_passages(
        make_texts_df(spark, rows)
    ).collect():
        assert bool(removed) == (24 <= doc_id < 36)
        assert all(
            rows[doc_id][1][start:end] in rows[doc_id - 24][1] for start, end in removed
        )


def test_handles_edge_case_rows(spark):
    cjk_text = "".join(chr(0x4E00 + n * n % 9973) for n in range(400))
    unchanged_rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, None),
        (3, ""),
        (4, "a b"),
        (5, "a b"),
        (6, cjk_text),
    ]
    result = remove_repeated_passages(
        make_texts_df(spark, [(None, PASSAGE), (7, cjk_text), *unchanged_rows], 8)
    )
    emptied_rows = [(None, "", [(0, len(PASSAGE))]), (7, "", [(0, 400)])]
    rows = [
        (doc_id, text, [*map(tuple, spans)]) for doc_id, text, spans in result.collect()
    ]
    assert_same_rows(rows, [*emptied_rows, *((*row, []) for row in unchanged_rows)])


def test_removes_repeats_within_long_documents_without_truncation(spark):
    long_text = generate_text(200_000, "long")
    rows = [(1, f"{PASSAGE} {long_text} {PASSAGE}"), (2, "a" * 50_000)]
    result = dict(
        remove_repeated_passages(make_texts_df(spark, rows)).drop("removed").collect()
    )
    assert (
        result[1].startswith(f"{PASSAGE} {long_text}")
        and result[1].count(PASSAGE[100:]) == 1
    )
    assert 0 < len(result[2]) < 200


def test_keeps_one_copy_of_passage_when_texts_share_an_id(spark):
    docs = make_texts_df(spark, [(1, f"a {PASSAGE}"), (1, f"b {PASSAGE}")])
    result = remove_repeated_passages(with_clashing_columns(docs, "removed"))
    assert sorted(len(row.removed) for row in result.collect()) == [0, 1]
    assert_clashing_columns_survive(result)

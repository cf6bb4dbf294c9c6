"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.decontamination import ContaminationThresholds, decontaminate
from ledgerwatch.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    make_texts_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, get_plan_text

WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12)
QUESTION = "What is the sum of all odd numbers below one hundred?"


def run_decontamination(spark, docs, items, *args, **kwargs):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = make_texts_df(spark, docs) if isinstance(docs, list) else docs
    return decontaminate(docs, benchmark, *args, **kwargs)


def runs(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(WORDS_STRATEGY, st.integers(1, 6)), max_size=5),
    WORDS_STRATEGY,
    WORDS_STRATEGY,
)
def test_automaton_matches_brute_force_ngram_search(item_specs, prefix, suffix):
    items = [
        BenchmarkItem(str(n), tokens, min(window, len(tokens)))
        for n, (tokens, window) in enumerate(item_specs)
    ]
    text = [*prefix, b"unknown", *suffix]
    expected_hits = {
        (name, (start, start + window))
        for name, tokens, window in items
        for start, ngram in enumerate(runs(text, window))
        if ngram in runs(tokens, window)
    }
    item_ngrams = (
        ngram
        for item in items
        for length in range(13)
        for ngram in runs(item.words, length)
    )
    match_lengths = [
        len(ngram) for ngram in item_ngrams if ngram in runs(text, len(ngram))
    ]
    automaton = SuffixAutomaton(items)
    result = automaton.scan(text)
    assert set(result.spans) == {span for _, span in expected_hits}
    assert result.items == {name for name, _ in expected_hits}
    assert result.longest == max(match_lengths, default=0)
    assert len(automaton) <= 1 + 2 * sum(len(item.words) for item in items)


def test_removes_contamination_ignoring_case_and_punctuation(spark):
    prefix = generate_text(12, 1)
    suffix = generate_text(3, 2)
    docs = [
        (1, f"{prefix}: {QUESTION.upper().replace(' ', ', ')} {suffix}"),
        (2, f"{prefix} what is the sum of all odd numbers below ten"),
        (3, QUESTION),
    ]
    result = run_decontamination(spark, docs, [(7, QUESTION)])
    assert result.drop("text").collect() == [
        (1, 26, 11, ["7"], 11, [(12, 23)], True, f"{prefix}: {suffix}"),
        (2, 22, 0, [], 9, [], True, docs[1][1]),
        (3, 11, 11, ["7"], 11, [(0, 11)], False, ""),
    ]
    assert "Exchange" not in get_plan_text(result)


def test_flags_partial_match_that_meets_item_coverage_threshold(spark):
    docs = [(1, "so the sum of all odd numbers"), (2, "so the sum of all odd ones")]
    result = run_decontamination(
        spark, docs, [(7, QUESTION)], ContaminationThresholds(item_coverage=0.5)
    )
    assert [row.n_hit for row in result.collect()] == [6, 0]


def test_span_removal_creates_no_new_contamination(spark):
    (row,) = run_decontamination(
        spark, [(1, "x a b c d y")], [(1, "b c"), (2, "a d")]
    ).collect()
    assert (row.n_hit, row.clean_text) == (2, "x y")


def test_sharded_benchmark_matches_single_automaton(spark):
    items = [(n % 7, " ".join(words(3 + n, n, 9))) for n in range(12)]
    docs = [
        (n % 30, f"{' '.join(words(40, -n, 9))} {items[n % 12][1]}") for n in range(40)
    ]
    docs += [docs[0], (None, None)]
    unsharded, sharded = (
        run_decontamination(spark, docs, items, words_per_automaton=size)
        for size in (1000, 40)
    )
    assert "Join" in get_plan_text(sharded)
    assert_same_rows(sharded, unsharded.collect())


def test_span_removal_creates_no_new_contamination_across_benchmark_shards(
    spark, either_size
):
    items = [(n, generate_text(10, n)) for n in range(4)]

    def insert_into_item(index, text):
        tokens = items[index % 4][1].split()
        return " ".join([*tokens[:5], text, *tokens[5:]])

    docs = [
        (n, f"x {insert_into_item(n + 2, insert_into_item(n + 1, item))} y")
        for n, item in items
    ]
    result = run_decontamination(spark, docs, items, words_per_automaton=15)
    assert_same_rows(result.select("n_hit", "clean_text"), [(10, "x y")] * 4)


def test_handles_edge_case_rows(spark):
    items = [
        (2, "yes"),
        (2, "Yes!"),
        (10, "yes"),
        (None, "é"),
        (3, None),
        (4, "..."),
        (4, "..."),
    ]
    docs = [
        (None, None),
        (1, ""),
        (2, "É é"),
        (2, "É é"),
        (3, f"{generate_text(300_000, 1)} yes"),
    ]
    result = run_decontamination(spark, docs, items).select(
        "doc_id", "n_words", "n_hit", "items", "usable"
    )
    assert result.collect() == [
        (None, 0, 0, [], True),
        (1, 0, 0, [], True),
        *[(2, 2, 1, [""], True)] * 2,
        (3, 300_001, 1, ["10", "2"], True),
    ]


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs = with_clashing_columns(
        make_texts_df(spark, [(1, QUESTION), (2, None)]), "items", "clean_text"
    )
    result = run_decontamination(spark, docs, [])
    assert [row.clean_text for row in result.collect()] == [QUESTION, None]
    assert_clashing_columns_survive(result)

"""Tests for the built-in queries on sample, edge-case and empty tables."""

import html
import inspect
import re
from collections import Counter

import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.tables import read_corpus_table
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, data_dir, get_plan_text

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and query is not queries.sql_definition
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_corpus):
    return odd_corpus if request.param == "odd" else data_dir("sf0.01")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if queries.sql_definition(name)]
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_corpus_sql(queries.sql_definition(name), folder)
    rows = QUERIES[name](spark, folder).collect()
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []


def test_source_mix_meets_targets_without_python_udfs(spark, folder):
    mix_df = queries.source_mix(spark, folder)
    rows = mix_df.collect()
    taken_by_source = Counter()
    for row in rows:
        taken_by_source[row.source] += row.taken
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert all(abs(taken_by_source[row.source] - row.target) <= 3 for row in rows)
    assert not re.search("Python|Arrow|Pandas|RDD", get_plan_text(mix_df))


def test_main_texts_extracts_article_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in fragments))
        )

    # The model is trained on 300 of these 2,500 pages.
    pages = read_corpus_table(spark, data_dir("sf0.1"), "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_same_rows(queries.main_texts(spark, data_dir("sf0.1")), expected)

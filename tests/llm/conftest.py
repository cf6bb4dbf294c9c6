"""Fixtures for edge-case and empty corpus directories. All content is synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32()},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}


def write_corpus(corpus_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    item = generate_text(30, "item")
    base = generate_text(200, "base")
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "Élan",
        "élan",
        "ONE\x0btwo",
        "one two",
        "a\xa0b",
        "x\x00y",
    ]
    overlapping_texts = [
        base,
        base.upper(),
        f"{base} tail",
        item,
        f"{generate_text(90, 1)} {item.title()}, too",
    ]
    low_quality_texts = [
        generate_text(80, n).upper().replace(" ", "!! ") for n in range(10, 20)
    ]
    texts = [
        *edge_case_texts,
        *overlapping_texts,
        *low_quality_texts,
        *(generate_text(60 + n, n) for n in range(20, 96)),
    ]
    sources = ["a", "B", None, "é", "a", "a", "\U0001f600", "～"]
    documents = [
        (
            doc_id,
            text,
            None,
            sources[doc_id % 8] if doc_id != 6 else "tiny",
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    urls = (
        """http://example.org HTTP://WWW.Example.ORG/en/12#x ftp://org/ http://notorg/
        x://example.org/EN/1 //example.org/es/ http://example.org:80/es/ http://a.com?x=/de/
        http://a.com/de/?u=http://b.org/ http://casino.org/ http://my-casino.net http://É.com/fr/é
        ://""".split()
    )
    rng = random.Random(1)
    vectors = [[rng.choice([-0.5, -0.001, 0.25]) for _ in range(3)] for _ in range(160)]
    vectors[50:54] = [None, [None, 1, 1], [math.nan, 1, 1], [math.inf, 1, 1]]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        labels=[
            (doc_id, int(text not in low_quality_texts))
            for doc_id, text in enumerate(texts)
        ],
        benchmark=[
            (2, item),
            (10, item[:90]),
            (3, "One, two!"),
            (4, None),
            (5, "?"),
            (6, "Élan"),
        ],
        pages=[(page_id, url, None) for page_id, url in enumerate([None, "", *urls])],
        embeddings=list(enumerate(vectors, -50)),
    )

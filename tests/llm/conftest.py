"""Corpus directory fixtures for the query tests."""

import math

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write an edge-case corpus with nulls, empty and very long values, duplicates and ties.

    The contact details and conversations are synthetic.
    """
    long_text = generate_text(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 50),
        "é 😀 write to ann@example.org or 10.0.0.1",
    ]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2],
        [1, 2],
        [2, 4],
        [1, 2, 0],
        [-1, 0.5],
    ]
    roles = [None, "user", "system", "bot"]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (i - 3, text, [None, "en"][i % 2], [None, "src1", "x"][i % 3])
            for i, text in enumerate(texts)
        ],
        labels=[(i, [1, 1, None, 1, 0][i % 5]) for i in range(40)],
        embeddings=[(i * 25 - 50, vector) for i, vector in enumerate(vectors * 2)],
        pages=[
            (i - 3, [None, "http://a.example/é \r\n"][i % 2], text)
            for i, text in enumerate(texts)
        ],
        conversations=[
            (i % 3, [i, 0, None][i % 3], roles[i % 4], text)
            for i, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)

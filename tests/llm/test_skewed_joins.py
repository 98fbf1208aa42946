"""Tests for skewed joins (one key has a third of the rows) with lookup tables too large to broadcast. Addresses are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id, to_json

from tests.llm.support import documents, replace_random_words, generate_text, table
from tests.support import assert_same_rows, records
from ticketmill.llm import staging
from ticketmill.llm.embedding_dedup import find_near_duplicate_vectors
from ticketmill.llm.sanitising import sanitise
from ticketmill.llm.text_dedup import find_near_duplicate_groups
from ticketmill.llm.warc import pages_to_chunks


@pytest.fixture(autouse=True)
def few_rows_per_salt(monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_SALT", 5)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_salted_keys", [1, 100])
def test_salted_join_matches_unsalted_join(
    spark, many_partitions, monkeypatch, how, max_salted_keys
):
    monkeypatch.setattr(staging, "MAX_SALTED_KEYS", max_salted_keys)
    keys = [0] * 100 + [None] * 50 + [-1] * 50 + list(range(100))
    skewed_df = table(spark, [*enumerate(keys), (0, 0), (None, 0)], "id long, key long")
    lookup_df = table(
        spark,
        [(None, 1), (0, None), *((key, -key) for key in range(0, 200, 2))],
        "key long, value long",
    )
    assert_same_rows(
        staging.salted_join(skewed_df, lookup_df, ["key"], "id", how),
        records(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("key", [0, -1, None], ids=["matched", "unmatched", "null"])
def test_hot_key_is_spread_across_partitions(spark, many_partitions, key):
    skewed_df = spark.range(2000).withColumn("key", lit(key).cast("long"))
    joined_df = staging.salted_join(
        skewed_df, spark.range(10).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 700


def sanitised(spark):
    pii_texts = [
        f"Zebulon of Stanwick {generate_text(i, 6, 30)} is zeb@example.org"
        for i in range(4)
    ]
    result = sanitise(
        documents(
            spark,
            [generate_text(i, 12, 30) for i in range(60)]
            + pii_texts
            + pii_texts[:1] * 30,
        )
    )
    assert result.filter("text LIKE '[REMOVED]%'").count() == 34
    return result.withColumn("spans", to_json("spans"))


def grouped_texts(spark):
    texts = [generate_text(i, 80) for i in range(40)]
    return find_near_duplicate_groups(
        documents(
            spark, texts + [replace_random_words(texts[0], i, i % 2) for i in range(20)]
        )
    )


def grouped_vectors(spark):
    vectors = [[1.0, 0.0]] * 20 + [None] * 20 + [[1.0, i / 5] for i in range(20)]
    return find_near_duplicate_vectors(
        table(spark, enumerate(vectors), "vec_id long, embedding array<double>")
    )


def archived(spark):
    pages = [
        (page_id, None, f"page {page_id % 40}" if page_id % 3 else "not found")
        for page_id in range(60)
    ]
    return pages_to_chunks(
        table(spark, pages, "page_id long, url string, html string"),
        datetime(2024, 5, 1, tzinfo=UTC),
    )


@pytest.mark.parametrize(
    "operator", [sanitised, grouped_texts, grouped_vectors, archived]
)
def test_results_are_unchanged_when_broadcast_is_disabled(spark, monkeypatch, operator):
    expected = records(operator(spark))
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    result = operator(spark)
    assert_same_rows(result, expected)

"""Helpers for building small test corpora. All texts, people and numbers are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import records
from ticketmill.session import create_local_dataframe

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_FILE_SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": _INT, "toxic": _INT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": _INT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two\twords",
    "É é ß İ K",
    "no break spaces\x1cor\x85others",
    "nul\x00 nul \x00",
    "ทดสอบ ข้อความ 😀😀 漢字",
    "it's we'll they'd  \n\n 123 4.5",
    "x" * 3000,
    "a b c d e a b c d e a b c d e",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id key row group root tile weight leads slice draw label path budget epoch spans terms text_key
    n_tokens component_id kept score rank vector content copies ordinal first part payload size _slice _lookup_key"""


def generate_text(seed, n_words, vocab_size=5000):
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}z" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"e{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def table(spark, rows, schema, n_partitions=3):
    """Create a DataFrame from tuples and repartition it into `n_partitions` partitions."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).repartition(n_partitions)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES.split())
    )


def write_corpus(corpus_dir, **tables):
    """Write the corpus tables as Parquet files from tuples. Omitted tables are written empty."""
    for name, columns in _FILE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_corpus(corpus_dir, name):
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(corpus_dir, sql):
    with duckdb.connect() as connection:
        for name in _FILE_SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return records(connection.sql(sql).to_arrow_table())

"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.helpers import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    "a\x00b \x00",
    "no break Ä ä 😀 中文",
    "!!! ??? ...",
    "x" * 300,
    "x" * 200 + "y",
    "again and " * 60,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "kept",
    "spans",
    "other_id",
    "found",
    "position",
    "positions",
    "a.b",
]


def words(seed, count, vocabulary=5000):
    """Sample pronounceable words uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "rü"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def make_prose(seed, count):
    """Generate capitalised sentences with stop words, full stops and random line breaks."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.4 else x
        for x in words(seed, count)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(original, seed, n_edits):
    """Return a copy of a word list with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(original)
    for edit_index in range(n_edits):
        position = rng.randrange(len(result))
        new_word = f"new{seed}x{edit_index}"
        result[position : position + 1] = rng.choice(
            [[new_word], [new_word, result[position]], []]
        )
    return result


def assign_doc_ids(texts, seed=0):
    """Map shuffled document IDs, including a negative and a very large one, to the given texts."""
    ids = [-5, 1 << 40, *range(len(texts))][: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def documents(spark, texts):
    """Create a documents DataFrame from an ID-to-text mapping or ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return make_dataframe(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df, *columns):
    """Map each ``doc_id`` to its column value (a tuple for several columns), asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result


def read_sample_rows(data_dir, name="documents"):
    """Read the rows of a sample table as dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()

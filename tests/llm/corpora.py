"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ["sk", "ør", "ng", "tj", "å", "vik", "el"],
    "south": ["la", "ña", "ro", "ci", "ón", "ma", "to"],
    "east": ["жи", "ко", "ва", "ны", "ст", "ра", "й"],
}

# Names that operators use for output or intermediate columns.
_CLASHING_COLUMNS = (
    "block bucket count epoch first fingerprint key mask node offset pieces place root row size "
    "spans start end words whole removed kept_text kept_bytes n_words n_bytes n_removed score "
    "lang_pred predicted toxic target taken component_id tokenizer n_tokens counts rank shard"
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def documents(spark: SparkSession, corpus: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` from an id-to-text mapping."""
    return table(spark, "doc_id long, text string", corpus.items())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns set to the literal 'extra' to expose column name collisions."""
    names = [
        name
        for name in [*_CLASHING_COLUMNS.split(), "odd.name"]
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def collect_by_doc_id(df: DataFrame) -> dict[Any, Row]:
    """Collect rows into a dict keyed by `doc_id`, asserting that rows sharing an id are equal."""
    rows_by_id: dict[Any, Row] = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row.doc_id, row) == row
    return rows_by_id


def prose(seed: int, count: int, language: str = "south") -> str:
    """Generate `count` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
    )


def repetitive_corpus() -> dict[int, str | None]:
    """Build duplicates, shared and periodic passages, mixed whitespace, and null and long texts."""
    passage = prose(1, 60)
    footer = prose(2, 25, "north")
    corpus: dict[int, str | None] = {
        -(2**63): f"{prose(3, 30)} {passage}",
        -5: None,
        -4: "",
        -3: " \t\n ",
        0: f"{passage} {prose(4, 30, 'east')}",
        1: f"{passage} {prose(4, 30, 'east')}",
        2: "\n" + passage.replace(" ", " \t\x0b\x0c\r") + "\n",
        3: passage.replace(" ", " "),
        4: "ha " * 21,
        5: "ha " * 300,
        6: f"{prose(5, 40)} \x00 {prose(5, 40)}",
        7: "too short",
        8: "too short",
        9: " ".join(passage.split()[:19]),
        10: " ".join(passage.split()[7:27]),
        11: f"{prose(6, 50_000)} {passage}",
        12: f"🙂 {prose(6, 50_000)}",
        2**63 - 1: f"{prose(7, 10)} {prose(4, 30, 'east')} {prose(8, 10)}",
    }
    return corpus | {
        100 + n: f"{prose(n + 9, 8)} {footer} {prose(-n - 99, 8)}" for n in range(60)
    }


def two_letter_corpus(separator: str) -> dict[int, str | None]:
    """Generate texts over a two-symbol alphabet, so even long substrings repeat by chance."""
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 70)
    return {
        n: separator.join(rng.choices("ab", [4, 1], k=rng.randint(0, 90))) for n in ids
    }

"""Small test corpora for the text operators. All texts, languages and insults are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

SYLLABLES = {
    "aa": "ka ta mo ri su ne ho yu".split(),
    "bb": "sch ung ver ein lich ber tz äu".split(),
    "cc": "при ст ово ни ка же ль дя".split(),
}

INSULTS = [
    stem + suffix
    for stem in ("zorg", "blux")
    for suffix in ("ak", "el", "im", "ot", "un")
]

# Column names that the operators use for their own output or intermediate results.
CONFLICTING_COLUMNS = """
    row key draw size count rank hash content label tag score spans kept keep_id group_size partner component_id
    n_hit items license matches copies target shard slot start stretch listed_id _salt
""".split()


def make_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_toxic_text(seed: object, num_words: int) -> str:
    rng = random.Random(f"insult {seed}")
    words = make_text(seed, num_words).split()
    for _ in range(2 + num_words // 40):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all four tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

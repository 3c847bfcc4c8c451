"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "ref",
    "row",
    "spans",
    "kept",
    "score",
    "group",
    "hash",
    "letters",
    "_word",
    "_number",
    "_size",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words that are unlikely to overlap with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "two\nwords"),
    (
        7,
        "ÉCOLE école İstanbul ΟΔΟΣ é ́x  nbsp　wide\u0085 \x00nul \x1cfs 日本語 🙂 <s> <|endoftext|> ▁ ",
    ),
    (8, "1234 ... !!! it's 'S"),
    (-9, random_text(1, 120)),
    (2**62, random_text(1, 120)),
    (10, random_text(2, 90)),
    (10, random_text(2, 90)),
    (11, random_text(3, 90)),
    (11, random_text(4, 90)),
    (None, random_text(3, 90)),
    (None, random_text(5, 70)),
    (12, random_text(6, 40_000)),
    (13, "a" * 20_000),
    (14, "ab " * 3_000),
    (15, " " * 100 + "x" + "=" * 70),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with three partitions, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing)
    ).repartition(3)


def stored(
    folder: str, name: str = "documents", columns: tuple[str, ...] = ("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def collect_retained_docs(result: DataFrame) -> Counter:
    """Collect the ids and texts retained by a filter, asserting that the extra columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result.collect()
    assert all(row[2:] == CONFLICTING_COLUMNS for row in rows)
    return Counter(row[:2] for row in rows)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert to_multiset(result) == Counter(expected.fetchall())

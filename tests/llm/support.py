"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus a few that require quoting.
CLASHING_NAMES = (
    *"row_key key node term position count host figures cut blocks piece base _input_0 _slot _salt _rank".split(),
    "odd.name",
    "odd name",
)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_preserved(rows: list, replaced: Iterable[str] = ()) -> None:
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in set(CLASHING_NAMES).difference(replaced)
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def as_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparison, optionally selecting only ``columns``."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    )


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(n_words)
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()

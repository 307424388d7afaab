"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka to mi ru na so ke yo ha shi".split(),
    "bb": "bre vel dun gör wicht laß pfe zü".split(),
    "cc": "да ни про ско вер ли му жа".split(),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """a anchor before bucket contaminated copies count distrust draw fingerprint first host
id_hash ids items kept key lane lang_pred n_hit n_tokens n_words number others path payload place
position rank removed root rule score start term text_hash trust verdict digest quality""".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language. Different seeds share no long substring."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [8, 1, 1])[0] for word in words)


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a pages DataFrame from (page_id, url, html) rows, plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t "),
    (-4, "Ünï ÇÖDE 😀\x00 a\u00a0b"),
    (None, None),
    (None, generate_text("no id", 80)),
    (-5, generate_text("repeated row", 80)),
    (-5, generate_text("repeated row", 80)),
    (-6, generate_text("one id", 80)),
    (-6, generate_text("two texts", 80, "cc")),
    (-7, generate_text("very long", 60_000)),
]


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)

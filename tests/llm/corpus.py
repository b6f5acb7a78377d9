"""Small test corpora. All texts, labels and URLs are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
SYLLABLES = {
    "north": "ka ri sto ven hul dak pre mun fo zit".split(),
    "south": "la mé ou bia ço ne qui tá sel go".split(),
    "east": "ка ри сто вен хул дак пре мун фо зит".split(),
}
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "One two",
        "ONE  two\tthree",
        "123 456",
        "!?",
        "\x00a\x1fb\x7f",
    ],
    *[
        "a\u00a0b\u2003c\u0085d",
        "İSTANBUL ǅ ß É é",
        "😀 😀😀 \ufe0f",
        "e\u0301 \u0301",
        "a" * 5000,
    ],
    "你好，世界。こんにちは",
    *[
        "x\n\nx\n \n \nx \nx\r\nx\r",
        "it's  <|endoftext|>  'll . , 3.5,\n next \n\n",
        "#*$%&|<> " * 30,
        "la " * 9,
    ],
]
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://A.Example.NET/en/x?y#z",
        "x://org/fr/",
    ],
    *[
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://example.com/de?/",
        "http://planet/",
    ],
    *[
        "http://example.net:80/en/",
        "a://b://c.net/d",
        "http://a\n.org/fr/\n",
        "http://.net/",
        "a://É.org/fr/é",
    ],
    "http://" + "a." * 9999 + "net/",
]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with their indices as `doc_id`, coalesced to three partitions."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(3)


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        row[column]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and ids, ties, and empty and very long texts."""
    rng = random.Random(1)
    items = [generate_text(rng, n_words) for n_words in (40, 13, 12, 2)]
    texts = [
        generate_text(rng, rng.randrange(90), language)
        for language in SYLLABLES
        for _ in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *items,
        f"{texts[1]} {items[0].upper()}",
        texts[2] * 3,
        generate_text(rng, 30_000),
    ]
    docs = [
        (
            doc_id - 3,
            text,
            rng.choice([None, *SYLLABLES]),
            rng.choice([None, "", "a", "a", "b"]),
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        *docs[:4],
        *[docs[5]] * 30,
        (7, "another text", "north", "a", 1),
        (None, "nameless", None, None, None),
    ]
    docs += [
        (None,) * 5,
        (2**63 - 1, texts[0], "north", "a", 0),
        (-(2**63), texts[9], "north", "b", 0),
    ]
    labels = [
        (rng.choice([None, *range(120)]), *rng.choices([None, 0, 1], k=2))
        for _ in range(150)
    ]
    hosts = ["a.example.net", "example.com", "b.org", "c.test"]
    urls = [
        f"https://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{page}"
        for page in range(80)
    ]
    return {
        "documents": docs,
        "labels": labels,
        "benchmark": [
            *zip((9, 10, 2, 3), items),
            (10, items[0]),
            (9, items[0]),
            (None, "one"),
            (4, None),
            (5, "!"),
        ],
        "pages": [
            (None, None, None),
            *[
                (page // 2, url, None)
                for page, url in enumerate(urls + EDGE_CASE_URLS + urls[:3])
            ],
        ],
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the rows as Parquet tables. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def create_corpus_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection

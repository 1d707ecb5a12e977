"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "mark",
    "cut",
    "spans",
    "first",
    "words",
    "guess",
    "hash",
    "cell",
    "draw",
    "odd.`name",
]


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    records = [dict(zip(SCHEMA.names, value)) for value in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_extra_columns_preserved(actual_rows: list[dict]) -> None:
    assert actual_rows and all(
        row[name] == "extra" for row in actual_rows for name in CONFLICTING_COLUMNS
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "xyz")
    return " ".join(words)


def mask_to_spans(mask: list[bool]) -> list[dict]:
    """Return the maximal runs of true values as half-open spans."""
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *mask], [*mask, False]))
        if previous != current
    ]
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def make_repetitive_corpus(seed: int) -> list[tuple]:
    """Build a corpus with shared passages of varying length, periodic text and edge-case rows.

    One passage appears in a third of the documents.
    """
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words)
        for num_words in (3, 4, 5, 6, 7, 9, 20, 49, 50, 51, 70, 75, 130)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 30)),
                passage,
                generate_text(rng, rng.randint(0, 30)),
            ]
        )
        for passage in [*rng.choices(passages, k=60), *[passages[-1]] * 40]
    ]
    texts += [apply_random_edits(rng, passages[-1], 1) for _ in range(15)]
    texts += [generate_text(rng, 300, "ab") for _ in range(3)] + [
        " ".join(rng.choices("xy", k=200)) for _ in range(3)
    ]
    repeated_text = generate_text(rng, 90)
    split_text = generate_text(rng, 90)
    texts += [
        f"{repeated_text} and {repeated_text}",
        split_text[:250],
        split_text[250:],
        split_text,
        passages[-2].replace(" ", "\t \n"),
    ]
    texts += [
        None,
        "",
        " \n",
        "a" * 399,
        "b" * 400,
        "c" * 401,
        "ab " * 300,
        "ab " * 55,
        "\0" * 900,
        "é€😀\xa0" * 60,
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 90)
    edge_cases = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, passages[-2]),
        (None, null_id_text),
        (None, repeated_text),
        (901, null_id_text),
    ]
    return [
        *enumerate(texts, -3),
        *edge_cases,
        (902, f"{generate_text(rng, 60_000)} {passages[-1]}"),
    ]

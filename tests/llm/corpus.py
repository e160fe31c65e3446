"""A small test corpus of edge-case documents. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne pu ra so ti vé ßu ño 語 Za".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_documents() -> list[Document]:
    """Generate edge-case documents. IDs are unique except for one duplicate row, and one ID is null."""
    passage, original = prose(1, 70), prose(2, 200)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "Two  WORDS",
        "non\u00a0breaking\u2003spaces\x1care\x85not separators \x00 \U0001f600",
        "a" * 900,
        "ab " * 150,
        "line one\n\nline one\n \nline two\n \nline one\r\nline two",
        "#tag *bold* $5 100% a&b x|y <b>",
        original,
        original,
        original.replace(" ", "\n", 30),
        original.upper(),
        original[:700] + " edit " + original[700:],
        f"{prose(3, 40)} {prose(4, 45)} {prose(5, 10)} {prose(4, 45)}",
        passage[: len(passage) // 2],
        passage[len(passage) // 2 :],
        prose(6, 30_000),
        *(
            f"{prose(100 + n, n)} {passage}\t{prose(200 + n, 30 - n)}"
            for n in range(31)
        ),
        *(prose(300 + n, 10 * n) for n in range(1, 15)),
    ]
    ids = random.Random(7).sample(range(-20, 500), len(texts))
    duplicate_row = (1 << 40, f"{prose(8, 60)} {passage}")
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (None, f"{passage} {prose(9, 60)}"),
    ]


def dedupe_and_sort_documents(documents: Iterable[Document]) -> list[Document]:
    return sorted(
        set(documents), key=lambda document: (document[0] is None, document[0] or 0)
    )


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(
        3
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a multiset of rows, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )

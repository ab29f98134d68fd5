"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that could collide with an operator's temporary columns, plus one that requires quoting.
CLASHING_COLUMNS = "key _key _KEY_ row _part _part_point _before _first _hits _more _removed _lines _spans _result _labels a.b"

Document = tuple[int | None, str | None, str | None, str | None, int | None]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "site",
) -> Document:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(rows: Iterable[Document]) -> DataFrame:
    return create_df(DOCUMENT_SCHEMA, rows)


def docs_from_texts(texts: Iterable[str | None]) -> DataFrame:
    return documents(make_document(doc_id, text) for doc_id, text in enumerate(texts))


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka ri to mu ne sa lo pe di gu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[Document]:
    """Return regular documents plus nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 60)
    shared_text = random_text(rng, 50)
    return [
        *[
            make_document(
                doc_id,
                random_text(rng, rng.randint(1, 200)),
                source=f"site{doc_id % 4}",
            )
            for doc_id in range(30)
        ],
        (None, None, None, None, None),
        make_document(30, None),
        make_document(31, ""),
        make_document(32, " \t\r\n\x0b\x0c"),
        make_document(33, "Word"),
        make_document(34, "É ü 😀 İ\x00x <|endoftext|> a\r\n\r\nb  c  d", None, None),
        make_document(35, random_text(rng, 450_000)),
        make_document(36, "x" * 20_000),
        make_document(37, "ha " * 5_000),
        make_document(None, random_text(rng, 40)),
        make_document(None, f"{shared_text} {random_text(rng, 9)}"),
        make_document(-7, f"{random_text(rng, 9)}\n{shared_text}"),
        make_document(-7, random_text(rng, 45)),
        make_document(2**62, duplicate_text),
        make_document(2**62, duplicate_text),
    ]


def with_clashing_columns(docs: DataFrame, *result_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and stale ``result_columns`` for an operator to overwrite, each set to its own name."""
    return docs.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS.split(), *result_columns]}
    )


def check_and_drop_clashing_columns(df: DataFrame) -> list[dict]:
    """Assert that column names are unique and ``CLASHING_COLUMNS`` are unchanged, then return the rows without them."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = collect_rows(df)
    assert all(
        row.pop(name) == name for row in rows for name in CLASHING_COLUMNS.split()
    )
    return rows

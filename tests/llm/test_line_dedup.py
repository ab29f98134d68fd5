from __future__ import annotations

from collections import Counter, defaultdict
from operator import itemgetter

from tests.helpers import values
from tests.llm.corpus import (
    Document,
    make_document,
    documents,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.functions.text import ASCII_WHITESPACE
from tillhouse.llm.jobs import boilerplate_removal
from tillhouse.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)


def reference_line_dedup(corpus: list[Document], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    for _, text, _, source, _ in corpus:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(ASCII_WHITESPACE)].add(source)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    results = Counter()
    for doc_id, text, *_ in corpus:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if line.strip(ASCII_WHITESPACE) not in boilerplate
        ]
        results[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return results


def test_boilerplate_removal_matches_exact_count_reference(corpus):
    cleaned_df = remove_boilerplate(
        with_clashing_columns(documents(corpus), "n_removed", "line", "site"),
        min_sites=3,
    )
    actual = map(
        itemgetter("doc_id", "text", "n_lines", "n_removed"),
        check_and_drop_clashing_columns(cleaned_df),
    )
    assert Counter(actual) == reference_line_dedup(corpus, 3)


def test_threshold_counts_only_distinct_sites():
    rows = [
        make_document(0, "menu\n\nown\nours\nmenu", source="a"),
        make_document(1, " menu\r\nours\r\n", source="a"),
        make_document(1, "menu", source=""),
        make_document(1, "menu", source=""),
        make_document(None, "ours\nmenu\nMenu", source=None),
    ]
    assert values(
        remove_boilerplate(documents(rows), min_sites=2), "doc_id", "text", "n_removed"
    ) == [
        (0, "\nown\nours", 2),
        (1, "", 1),
        (1, "", 1),
        (1, "ours\r\n", 1),
        (None, "ours\nMenu", 1),
    ]


def test_keep_mirrors_leaves_mirrored_documents_intact():
    texts = [
        "story\n\nending\n",
        "story\n\nending\n",
        "menu\nnews",
        "menu\nsport",
        None,
        "",
        " \n",
    ]
    rows = [
        make_document(doc_id, text, source=f"site{doc_id % 2}")
        for doc_id, text in enumerate(texts)
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(documents(rows), "_rest"), min_sites=2, keep_mirrors=True
    )
    assert [row[1:] for row in values(cleaned_df, "doc_id", "text", "n_removed")] == [
        (texts[0], 0),
        (texts[1], 0),
        ("news", 1),
        ("sport", 1),
        (None, 0),
        ("", 0),
        (" \n", 0),
    ]
    assert set(values(cleaned_df, "_rest")) == {"_rest"}


def test_lines_near_threshold_are_counted_exactly(spark):
    # Line n appears on n sites. These cardinalities are high enough that the sketch counts are approximate.
    docs = spark.range(1, 1001).selectExpr(
        "id AS doc_id", "string(id) AS text", "explode(sequence(1, id)) AS source"
    )
    occurrences_df = extract_line_occurrences(docs)
    line_ids_df = occurrences_df.select("key.doc_id", "line_hash").distinct()
    boilerplate_df = find_boilerplate_lines(occurrences_df, 500).join(
        line_ids_df, "line_hash"
    )
    assert values(boilerplate_df, "doc_id") == list(range(500, 1001))
    exact_counts = values(boilerplate_df.filter("is_exact"), "doc_id", "sites")
    assert all(doc_id == site_count for doc_id, site_count in exact_counts)
    assert 50 < len(exact_counts) < 200


def test_removes_boilerplate_from_text_with_many_lines():
    rows = [
        make_document(0, "menu\nown\n" * 200_000, source="a"),
        make_document(1, "menu", source="b"),
    ]
    assert values(remove_boilerplate(documents(rows), min_sites=2), "text") == [
        "",
        "own\n" * 200_000,
    ]


def test_job_removes_boilerplate_from_full_table(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    expected = reference_line_dedup(
        values(spark.read.parquet(f"{source_dir}/documents.parquet")), 10
    )
    assert Counter(values(boilerplate_removal(spark, source_dir))) == expected
    assert any(n_removed for *_, n_removed in expected)

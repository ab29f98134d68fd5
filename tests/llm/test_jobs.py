from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_sql
from tillhouse.cli import discover_jobs, main
from tillhouse.llm import jobs
from tillhouse.plans.statements import has_statement, load_statement

JOBS = discover_jobs(jobs)


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, small_source, name):
    actual = JOBS[name](spark, small_source).toArrow()
    expected = run_sql(small_source, load_statement(name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_cli_runs_corpus_job(small_source, output):
    main(
        ["document_fingerprints", small_source, "--hashes", "4", "--save", output], JOBS
    )
    assert max(map(len, pq.read_table(output)["fingerprint"])) == 4

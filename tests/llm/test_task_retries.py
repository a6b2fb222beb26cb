"""Tests that corpus operators return complete results when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext

from factorloom.llm import shared_keys, warc
from factorloom.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import collect_rows
from tests.llm.corpora import documents, apply_random_edits, words


def fail_first_attempt(func, after_calls):
    """Wrap ``func`` so that each task's first attempt fails after ``after_calls`` calls."""
    calls = []

    def flaky_wrapper(*args):
        calls.append(None)
        if len(calls) > after_calls and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost")
        return func(*args)

    return flaky_wrapper


def test_read_warc_ignores_partially_written_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc, "encode_record", fail_first_attempt(warc.encode_record, after_calls=10)
    )
    pages_df = spark.range(0, 60, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    warc.write_warc(pages_df, str(tmp_path))
    assert (
        len(list(tmp_path.glob("*.open"))) == len(list(tmp_path.glob("*.warc.gz"))) == 2
    )
    payloads_df = warc.read_warc(spark, str(tmp_path)).selectExpr(
        "int(string(payload)) AS number"
    )
    assert collect_rows(payloads_df) == [(page_id,) for page_id in range(60)]


@pytest.mark.parametrize(("step", "after_calls"), [("_pack", 0), ("_resolve", 3)])
def test_retries_do_not_drop_or_duplicate_fingerprints(
    spark, monkeypatch, step, after_calls
):
    docs_df = documents(
        spark,
        {
            seed: " ".join(apply_random_edits(words(1, 60), seed, 3))
            for seed in range(30)
        },
    )
    expected = collect_rows(remove_repeated_bytes(docs_df))
    monkeypatch.setattr(
        shared_keys, step, fail_first_attempt(getattr(shared_keys, step), after_calls)
    )
    assert collect_rows(remove_repeated_bytes(docs_df)) == expected

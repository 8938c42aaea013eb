"""Tests for the built-in queries on a full corpus directory, checked against DuckDB SQL and held-out labels."""

import subprocess
import sys
import zlib

import pytest
from pyspark import cloudpickle

from farelane.llm import (
    crf,
    ngram_blocks,
    piece_model,
    queries,
    queries_sql,
    shingles,
    warc_format,
)
from tests.comparison import assert_same_rows, run_sql

EXPECTED_SQL = {
    queries.archive_round_trip: queries_sql.RESPONSES_AND_REVISITS,
    queries.curriculum_mix: queries_sql.DOCUMENT_AND_SOURCE_SIZES,
    queries.divergence_quality: queries_sql.BASE_QUALITY_MEASURES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, EXPECTED_SQL[query])
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(
        queries.read_table(spark, data_dir).select("doc_id", "lang").collect()
    )
    rows = queries.word_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_executor_code_unpickles_without_farelane_installed(tmp_path):
    modules = (crf, ngram_blocks, piece_model, shingles, warc_format)
    pickled = cloudpickle.dumps(
        [obj for module in modules for obj in vars(module).values() if callable(obj)]
    )
    script = "import pickle, sys; sys.modules['farelane'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )

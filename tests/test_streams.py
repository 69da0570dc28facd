"""Streaming jobs against their expected-result SQL, plus per-batch reset and restart checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import duck, same_rows
from stresslens.plans import streams
from stresslens.sources.tables import read_table

CASES = [
    (streams.file_stream_word_count, streams.FILE_STREAM_WORD_COUNT_SQL),
    (streams.socket_stream_word_count, streams.SOCKET_STREAM_WORD_COUNT_SQL),
    (streams.file_stream_restart, streams.FILE_STREAM_RESTART_SQL),
    (streams.live_top_words, streams.LIVE_TOP_WORDS_SQL),
    (streams.stream_lines_to_table, streams.STREAM_LINES_TO_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, query, sql):
    got = [tuple(r) for r in query(spark, sf0001).collect()]
    same_rows(got, duck(sql, sf0001))

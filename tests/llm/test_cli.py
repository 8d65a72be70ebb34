"""Tests for the command-line interface, using synthetic documents."""

import pytest

from tests.llm.corpora import documents
from tests.support import collect_sorted_rows
from wattloom import SavedTable
from wattloom.llm.cli import main


def test_rerun_overwrites_saved_result(spark, tmp_path, capsys):
    documents(spark, [(1, "same"), (2, "same"), (3, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for _ in range(2):
        main(["exact_duplicates", str(tmp_path), f"{tmp_path}/result"])
    count, _, folder = capsys.readouterr().out.splitlines()[-1].partition(" rows in ")
    assert (
        count,
        collect_sorted_rows(spark.read.parquet(folder), "doc_id", "keep_id"),
    ) == ("3", [(1, 2), (2, 2), (3, 3)])
    assert SavedTable(spark, f"{tmp_path}/result").read().count() == 3


def test_unknown_query_exits_and_lists_valid_queries(capsys):
    with pytest.raises(SystemExit):
        main(["sort_socks", "in", "out"])
    assert "near_duplicates" in capsys.readouterr().err

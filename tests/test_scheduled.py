"""The command for schedulers, and models that single training jobs keep."""

from __future__ import annotations

import pytest

from cardscope.__main__ import main
from cardscope.plans import jobs


def test_command_stores_the_tables_and_reports_failures(spark, sf0001, out_dir, capsys, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    assert main([sf0001, out_dir, "--only", "train"]) == 1
    assert "customers_enhanced" in capsys.readouterr().err
    assert main([sf0001, out_dir, "--only", "etl"]) == 0
    stored = jobs.read_processed(spark, out_dir, "customers_enhanced").count()
    assert stored > 0
    assert main([f"{out_dir}/missing", out_dir]) == 1
    assert jobs.read_processed(spark, out_dir, "customers_enhanced").count() == stored
    with pytest.raises(SystemExit) as stop:
        main([sf0001, out_dir, "June"])
    assert stop.value.code != 0

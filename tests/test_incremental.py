"""Incremental runs end with the same tables as one full processing run."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pytest

from cardscope.plans import jobs
from cardscope.sources.table_store import OtherDateError, latest_entry


def test_stored_tables_are_refused_for_another_date(spark, sf0001, out_dir):
    jobs.run_card_etl(spark, sf0001, as_of=date(2025, 3, 31), output_dir=out_dir).collect()
    with pytest.raises(OtherDateError, match="transactions_processed"):
        jobs.portfolio_profile_run(spark, sf0001, output_dir=out_dir)
    assert jobs.portfolio_profile_run(spark, sf0001, as_of=date(2025, 3, 31), output_dir=out_dir).count() == 7

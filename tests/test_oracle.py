"""Each exact job against its reference SQL, on the smallest tables and on the odd ones."""

import pytest

from tarmac.plans import reports
from tarmac.plans.oracle import ORACLE_QUERIES
from tests.compare import duck, mismatch


def test_route_delay_trend_with_a_low_floor(spark, small_dir):
    from tarmac.operators.summaries import route_delay_trend
    from tarmac.plans.inputs import modeling_rows

    sql = ORACLE_QUERIES["route_delay_trend"].replace(">= 1000", ">= 5")
    expected = duck(small_dir).sql(sql).fetchall()
    got = route_delay_trend(modeling_rows(spark, small_dir, with_reference=False), 5).collect()
    assert len(got) > 0 and mismatch(got, expected) is None


def test_table_preview_takes_smallest_record_ids(spark, small_dir):
    expected = duck(small_dir).sql(ORACLE_QUERIES["table_preview"]).fetchall()
    got = reports.preview(spark, small_dir).collect()
    assert mismatch(got, expected) is None

"""Jobs compared with reference SQL on the small tables and on the odd tables."""

import pytest

from compare import assert_same, duck
from snapline.plans import  loads
from snapline.plans import scenario_sql as scn


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_calendar_dimension_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cal = loads.dim_calendar_sync(spark, data_dir).withColumnRenamed("actual_date", "date_start")
    assert_same(cal, duck(data_dir), scn.dimension_history_sql("calendar"), ("day_id", "day_of_week", "model_date"))
    days = cal.where("day_of_week <> date_format(date_start, 'EEEE') OR model_date IS NOT NULL")
    assert days.count() == 0

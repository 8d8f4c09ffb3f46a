"""Plan shape: filters and column pruning reach the scan; no Python runs per row."""

import pytest

from censuskit.plans import cleaning, quality, summaries, uploads
from censuskit.plans.features import clean_typed_persons
from censuskit.sources.tables import read_persons


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_and_columns_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan_text(clean_typed_persons(read_persons(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(agep), IsNotNull(schl), IsNotNull(sex), IsNotNull(rac1p), IsNotNull(pincp)" in text
    assert "GreaterThan(pincp,0.0)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "remark" not in scan and "loaded_at" not in scan


@pytest.mark.parametrize("job", [
    summaries.income_summary_by_state, summaries.income_by_sex, summaries.exact_median_income,
    quality.late_arrival_report, quality.reconcile_delivery_counts, cleaning.preview_first_rows,
])
def test_no_python_evaluation_in_plans(spark, fresh_workdir, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_upload_parse_has_no_python(spark, fresh_workdir, small_dir):
    from censuskit.sources.tables import read_table
    from censuskit.sources.uploads import tag_lines

    text = plan_text(tag_lines(read_table(spark, small_dir, "upload_lines")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert uploads.parse_upload_lines(spark, small_dir).count() > 0


def test_preview_is_a_distributed_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(cleaning.preview_first_rows(spark, small_dir))

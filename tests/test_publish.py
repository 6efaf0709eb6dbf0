"""Published reports replace their earlier copy and can be read by name."""

from flightmart import catalog
from flightmart.warehouse.publish import publish_reports, reports


def test_publishing_twice_replaces_each_report(spark, data_dir, tmp_path):
    wh = catalog.full_load(spark, f"{data_dir}/sf0.001")
    first = publish_reports(wh, str(tmp_path)).collect()
    assert publish_reports(wh, str(tmp_path)).collect() == first
    expected = reports(wh)
    assert [r.report_name for r in first] == list(expected)
    for name, rows in first:
        assert spark.table(name).count() == spark.read.parquet(f"{tmp_path}/{name}").count() == rows
    assert sorted(spark.table("monthly_revenue_trend").collect()) == sorted(expected["monthly_revenue_trend"].collect())

import pytest

from limnos.plans.build import read_portal_results, read_portal_sites
from limnos.sources.raw import MissingColumnError

# The rows in these files are made up for the tests.
FIRST = """ResultIdentifier,MonitoringLocationIdentifier,ActivityStartDate,ResultMeasureValue,DetectionQuantitationLimitMeasure/MeasureValue,ActivityMediaName
R-1,ORG-1,2020-01-02, 1.5 ,NA,"Water, ""raw""
second line"
R-1,ORG-1,2020-01-02, 1.5 ,NA,Water
"""
SECOND = """DetectionQuantitationLimitMeasure/MeasureValue,ResultMeasureValue,Unknown,MonitoringLocationIdentifier,ResultIdentifier,ActivityStartDate
0.01,<0.01,x,ÖRG-2,,2021-12-31
"""


def write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder / name)


def test_files_with_other_column_orders_are_matched_by_name(spark, tmp_path):
    files = [write(tmp_path, "first file.csv", FIRST), write(tmp_path, "second.csv", SECOND)]
    rows = read_portal_results(spark, {"nitrate": files}).select(
        "result_id", "site_id", "sample_date_text", "chemical", "value_text", "rl_text", "activity_media", "unit_raw"
    )
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [
            ("R-1", "ORG-1", "2020-01-02", "nitrate", " 1.5 ", None, 'Water, "raw"\nsecond line', None),
            ("R-1", "ORG-1", "2020-01-02", "nitrate", " 1.5 ", None, "Water", None),
            (None, "ÖRG-2", "2021-12-31", "nitrate", "<0.01", "0.01", None, None),
        ],
        key=str,
    )


@pytest.mark.parametrize("text", ["", "R-1,ORG-1,2020-01-02,1.5,0.1\n", FIRST.replace("ResultMeasureValue", "Value")])
def test_a_file_without_header_or_required_column_is_refused(spark, tmp_path, text):
    files = [write(tmp_path, "good.csv", FIRST), write(tmp_path, "bad.csv", text)]
    with pytest.raises(MissingColumnError, match="bad.csv"):
        read_portal_results(spark, {"nitrate": files})


def test_site_files_follow_the_same_rules(spark, tmp_path):
    one = write(tmp_path, "one.csv", "MonitoringLocationIdentifier,LatitudeMeasure,LongitudeMeasure,StateCode,CountyCode\nA-1,47.5,-122.1,53,033\n")
    two = write(tmp_path, "two.csv", "CountyCode,StateCode,LongitudeMeasure,LatitudeMeasure,MonitoringLocationIdentifier\n7,41,-120.0,45.0,B-2\n")
    rows = read_portal_sites(spark, {"ortho": [one, two]}).select("site_id", "lat_text", "lon_text", "state_code", "county_code")
    assert sorted(map(tuple, rows.collect())) == [("A-1", "47.5", "-122.1", "53", "033"), ("B-2", "45.0", "-120.0", "41", "7")]


def test_rows_are_not_shuffled_to_find_their_columns(spark, tmp_path):
    files = [write(tmp_path, "first.csv", FIRST), write(tmp_path, "second.csv", SECOND)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_portal_results(spark, {"nitrate": files})
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert rows.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

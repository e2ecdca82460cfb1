"""Small inputs followed through the build by hand. No expected value comes from the library's own constants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from limnos.functions import parsing
from limnos.operators import loading, quality, repair, summaries
from limnos.operators.cleaning import build_results
from limnos.operators.sites import build_sites
from limnos.sources.raw import read_raw_sites

# Rows made up for the test.
RESULT_HEADER = (
    "analyte", "result_identifier", "monitoring_location_identifier", "activity_start_date", "result_measure_unit_code",
    "result_measure_value", "detection_limit_value", "result_detection_condition_text", "activity_media_name",
    "activity_media_subdivision_name", "monitoring_location_type_name",
)
RESULT_ROWS = """
nitrate,R01,A,2020-07-01,mg/l as N,1,,,Water,Groundwater,
nitrate,R02,A,2020-07-15,mg/l as N,3,,,Water,,Well
nitrate,R03,B,2020-07-20,mg/L as N,10,,,Water,Surface Water,Spring
nitrate,R04,C,2020-07-21,mg/L,7,,,Water,Groundwater,
nitrate,R05,A,2020-07-01,mg/l asNO3,4.4268,,,Water,Groundwater,
nitrate,R06,A,2021-01-10,mg/l as N,,0.5,Not Detected,Water,Groundwater,
nitrate,R07,D,2020-07-22,,,0.5,Not Detected,Water,Groundwater,
nitrate,R08,B,not a date,mg/l as N,2,,,Water,Groundwater,
nitrate,R09,B,2020-04-02,ug/l as N,500,,,Water,Surface Water,
nitrate,R10,B,2020-05-02,mg/l as N,<0.01,0.01,Below Reporting Limit,Water,,River/Stream
nitrate,R11,B,2020-07-03,mg/l as N,9,,,Sediment,,
nitrate,,A,2020-07-04,mg/l as N,9,,,Water,Groundwater,
ortho,R13,Z,2020-08-05,mg/l as P,2,,,Water,,Lake
ortho,R14,Z,2020-12-05,mg/l as P,2,,Not Detected,Water,,Lake
ortho,R15,Z,2020-08-05,mg/l asPO4,3.066,,,Water,,Lake
"""
SITE_HEADER = (
    "analyte", "monitoring_location_identifier", "monitoring_location_name", "latitude_measure", "longitude_measure", "state_code", "county_code"
)
SITE_ROWS = [
    ("nitrate", "A", "Creek, North", "47.1", "-122.5", "53", "7"),
    ("nitrate", "B", None, "47.2", "west", "6", None),
    ("nitrate", "C", "Well 3", None, None, None, None),
    ("ortho", "B", "Later name", "1", "1", "53", "33"),
    ("ortho", "D", "Long code", "47.3", "-122.1", "53", "1234"),
]


def raw_table(spark, header: tuple[str, ...], rows: list[tuple]):
    kinds = ", ".join(f"{name} string" for name in header)
    return spark.createDataFrame([(*row, row[0], i) for i, row in enumerate(rows, 2)], f"{kinds}, source_file string, line_no long")


@pytest.fixture(scope="module")
def results(spark):
    return build_results(raw_table(spark, RESULT_HEADER, [tuple(line.split(",")) for line in RESULT_ROWS.split("\n") if line]))


@pytest.fixture(scope="module")
def sites(spark):
    return build_sites(read_raw_sites(raw_table(spark, SITE_HEADER, SITE_ROWS)))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_results(results):
    columns = ["sample_date", "water_type", "is_nondetect", "value_raw", "value_for_stats", "value_std", "std_unit"]
    assert {row.result_id: tuple(row[c] for c in columns) for row in results.collect()} == {
        "R01": (day("2020-07-01"), "groundwater", False, 1, 1, 1, "mg/L as N"),
        "R02": (day("2020-07-15"), "groundwater", False, 3, 3, 3, "mg/L as N"),
        "R03": (day("2020-07-20"), "groundwater", False, 10, 10, 10, "mg/L as N"),
        "R04": (day("2020-07-21"), "groundwater", False, 7, 7, None, "mg/L as N"),
        "R06": (day("2021-01-10"), "groundwater", True, None, 0.25, 0.25, "mg/L as N"),
        "R07": (day("2020-07-22"), "groundwater", True, None, 0.25, None, "mg/L as N"),
        "R08": (None, "groundwater", False, 2, 2, 2, "mg/L as N"),
        "R09": (day("2020-04-02"), "surface_water", False, 500, 500, 500, "mg/L as N"),
        "R10": (day("2020-05-02"), "surface_water", False, None, None, None, "mg/L as N"),
        "R13": (day("2020-08-05"), "surface_water", False, 2, 2, 2, "mg/L as P"),
        "R14": (day("2020-12-05"), "surface_water", True, 2, 2, 2, "mg/L as P"),
    }


def test_sites(sites):
    assert {row.site_id: (row.site_name, row.lat, row.lon, row.state_fips, row.county_fips5) for row in sites.collect()} == {
        "A": ("Creek, North", 47.1, -122.5, "53", "53007"),
        "B": (None, 47.2, None, "6", "06000"),
        "C": ("Well 3", None, None, None, "00000"),
        "D": ("Long code", 47.3, -122.1, "53", "531234"),
    }


def test_monthly_summary(results):
    # The extreme means and medians of resampled sites are so likely that any sound generator finds these intervals.
    expected = {
        ("nitrate", "groundwater", day("2020-07-01")): (3, 4, 0.2, 14 / 3, 3, 2, 10),
        ("nitrate", "groundwater", day("2021-01-01")): (1, 1, 1, 0.25, 0.25, 0.25, 0.25),
        ("nitrate", "surface_water", day("2020-04-01")): (1, 1, 0, 500, 500, 500, 500),
        ("ortho", "surface_water", day("2020-08-01")): (1, 1, 0, 2, 2, 2, 2),
        ("ortho", "surface_water", day("2020-12-01")): (1, 1, 1, 2, 2, 2, 2),
    }
    found = summaries.agg_month(results).collect()
    assert len(found) == 10 and {row.metric for row in found} == {"mean", "median"}
    for row in found:
        n, n_sites, share, mean, median, low, high = expected[row.chemical, row.water_type, row.month_start]
        values = {"mean": (mean, None), "median": (None, median)}[row.metric]
        assert (row.n, row.n_sites, row.nd_frac, row.ci_low, row.ci_high) == pytest.approx((n, n_sites, share, low, high))
        assert (row.mean_value, row.median_value) == pytest.approx(values)


def test_summer_against_winter(results):
    found = {(r.chemical, r.water_type): (r.n_a, r.n_b, r.effect, r.ci_low, r.ci_high, r.p_value) for r in summaries.seasonal_test(results).collect()}
    assert found.keys() == {("nitrate", "groundwater"), ("ortho", "surface_water")}
    assert found["nitrate", "groundwater"] == pytest.approx((3, 1, 53 / 12, 1.75, 9.75, 0))
    assert found["ortho", "surface_water"] == pytest.approx((1, 1, 0, 0, 0, 2))


def test_quality_reports(results, sites):
    assert [tuple(r) for r in quality.qa_orphan_sites(results, sites).collect()] == [("Z", 2)]
    assert quality.qa_duplicate_result_ids(results).isEmpty()
    assert tuple(quality.qa_date_coverage(results).first()) == (day("2020-04-02"), day("2021-01-10"), 11)
    rates = {tuple(r)[:2]: tuple(r)[2:] for r in quality.qa_nondetect_rate(results).collect()}
    assert rates == {
        ("nitrate", "groundwater"): (pytest.approx(2 / 7), 7),
        ("nitrate", "surface_water"): (0, 2),
        ("ortho", "surface_water"): (0.5, 2),
    }


def applied(spark, rule, texts: list[str | None]) -> list:
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [row.v for row in rows.select("i", rule(F.col("t")).alias("v")).orderBy("i").collect()]


PARSED = [
    (parsing.missing_to_null, {"": None, "NA": None, "N/A": None, "null": None, "None": None, "nan": None, "na": "na", " ": " ", "0": "0"}),
    (parsing.to_number, {"1": 1, " -2.5e1 ": -25, ".5": 0.5, "<0.01": None, "1,000": None, "": None, None: None}),
    (parsing.to_int, {"12": 12, "+3": 3, "12.0": None, "99999999999": None}),
    (parsing.loose_date, {"2020-7-1": day("2020-07-01"), "2021-02-30": None, "07/01/2020": None}),
    (parsing.padded_date, {"2020-07-01": day("2020-07-01"), "2020-07-01 13:05": day("2020-07-01"), "2020-7-1": None, "2021-02-30": None}),
    (parsing.blank_to_null, {"": None, "  ": None, " x": " x"}),
    (parsing.parse_flag, {"True": True, " ND ": True, "non-detect": True, "nondetect": True, "1": True, "t": True, "yes": True, "y": True,
                          "0": False, "not detected": False, "no": False, None: False}),
    (parsing.scrub_na_number, {"NaN": None, "NA": None, "1na2": 12, "2.5E-2": 0.025}),
    (parsing.unit_key, {"mg/L as N": "mg/lasn", None: ""}),
    (lambda c: parsing.season_label(parsing.loose_date(c)), {
        "2020-12-31": "winter", "2020-2-29": "winter", "2020-03-01": "other", "2020-06-01": "summer", "2020-08-31": "summer", "2020-11-30": "other", None: None,
    }),
    (parsing.water_type, {"Aquifer": "groundwater", "a spring by the river": "groundwater", "Estuary": "surface_water", "Wetland": "surface_water",
                          "RESERVOIR": "surface_water", "Facility": "unknown", None: "unknown"}),
]


@pytest.mark.parametrize("rule, cases", PARSED)
def test_parsing_rules(spark, rule, cases):
    assert applied(spark, rule, list(cases)) == list(cases.values())


def test_other_bases_are_left_out(spark):
    rows = [("nitrate", "asNO3"), ("nitrate", "AS NO3"), ("nitrate", "as PO4"), ("ortho", "as PO4"), ("ortho", "as P")]
    raw = raw_table(spark, RESULT_HEADER, [(a, f"{a} {u}", "A", "2020-01-01", u, "8", "", "", "", "", "Lake") for a, u in rows])
    assert {r.result_id: r.value_std for r in build_results(raw).collect()} == {"nitrate as PO4": None, "ortho as P": 8}


def test_typed_loads(spark):
    lines = {
        "results": ["header", "R1\tA\t2020-07-01\tnitrate\tmg/l\t1.5\tx\t\tWater\t\tWell\tND\t1na2\tgroundwater\tNaN\tmg/L as N", "R2\t \t" + "\t" * 13, "short\tline"],
        "agg_month": ["header", "c\tw\tbad\t1\t1\t0\t1\t1\t1\t1\tmean", "c\tw\t2020-07-01\t3\t4.0\t0.2\t5\t3\t2\t10\tmean"],
        "test_results": ["header", "c\tw\tt\t1\t2\t0.5\t0\t1\t0.25", "c\tw\tt\t1\t2\t0.5\t0\t1\t0.25"],
    }
    staged = spark.createDataFrame(
        [("run", table, i, line) for table, own in lines.items() for i, line in enumerate(own, 1)], "run_id string, table_name string, line_no long, line string"
    )
    split = loading.split_staged_lines(staged)
    assert [tuple(r) for r in loading.load_table(split, loading.RESULTS).collect()] == [
        ("run", "R1", "A", day("2020-07-01"), "nitrate", "mg/l", 1.5, None, None, "Water", None, "Well", True, 12, "groundwater", None, "mg/L as N")
    ]
    assert [tuple(r) for r in loading.load_table(split, loading.AGG_MONTH).collect()] == [("run", "c", "w", day("2020-07-01"), "mean", 3, None, 0.2, 5, 3, 2, 10)]
    assert loading.load_table(split, loading.TEST_RESULTS).isEmpty()
    assert {(r.table_name, r.line_no): r.reason for r in loading.rejected_rows(split).collect()} == {
        ("results", 3): "blank_key", ("results", 4): "width", ("agg_month", 2): "bad_month"
    }
    assert [tuple(r) for r in loading.all_duplicate_keys(split).collect()] == [("run", "test_results", "c|w|t", 2)]


def test_export_repair(spark):
    tail = ",".join(str(i) for i in range(18))
    lines = [
        ("wide", "results_enriched", f"R01,A,Creek, North, Upper,{tail}"),
        ("quoted", "results_enriched", f'R01,A,"Creek, North",{tail}'),
        ("blank", "results_enriched", ""),
        ("blank", "results_enriched", ", ,"),
        ("narrow", "results_enriched", f"R01,A,{tail}"),
        ("summary", "monthly_summary", ",".join("abcdefghijkl")),
    ]
    exports = spark.createDataFrame(
        [(path, layout, ",", i, line) for i, (path, layout, line) in enumerate(lines, 1)], "file_path string, layout string, delimiter string, line_no long, line string"
    )
    found = {row.file_path: row.fields for row in repair.repair_exports(exports).collect()}
    assert found.keys() == {"wide", "quoted"}
    assert found["wide"] == ["R01", "A", "Creek, North, Upper", *tail.split(",")]
    assert found["quoted"] == ["R01", "A", "Creek, North", *tail.split(",")]
    rejects = {row.file_path: (row.line_no, row.n_fields, row.expected) for row in repair.repair_export_rejects(exports).collect()}
    assert rejects == {"narrow": (5, 20, 21), "summary": (6, 12, 11)}

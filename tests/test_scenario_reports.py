"""What is stored beside a scenario's verdict, on small made-up tables."""

from __future__ import annotations

from verilake.plans.scenarios import run_scenarios, scenario_reports

SCENARIOS = ("scenario_id string, rule_name string, scenario_name string, category string, expected_output string, expected_count long, "
             "test_query string, assertions array<string>, source_table string, target_table string")


def test_a_report_holds_what_its_verdict_rests_on(spark):
    tables = {"shop": spark.createDataFrame([(n, "a") for n in range(20)], "k long, t string"),
              "copy": spark.createDataFrame([(1, None), (1, None), (2, "b")], "k long, t string")}
    asserted = ["No null values", "Something else"]
    rows = [("s1", "r", "counts", "EDGE_CASE", None, None, None, asserted, "shop", "copy"),
            ("s2", "r", "uncounted", "EDGE_CASE", "may be empty", None, None, asserted[1:], "shop", "copy"),
            ("s3", "r", "same", "HAPPY_PATH", None, None, None, asserted[:1], "shop", "shop"),
            ("s4", "r", "gone", "NEGATIVE", None, None, None, asserted[:1], "shop", "missing")]
    scenarios = spark.createDataFrame(rows, SCENARIOS)
    verdicts = {row.scenario_id: row for row in run_scenarios(spark, scenarios, tables).collect()}
    reports = {row.scenario_id: row for row in scenario_reports(spark, scenarios, tables).collect()}
    assert {key: row.status for key, row in reports.items()} == {"s1": "FAIL", "s2": "FAIL", "s3": "PASS", "s4": "ERROR"}
    for key, row in reports.items():
        assert all(row[column] == verdicts[key][column] for column in verdicts[key].asDict())
        assert len(row.found or []) == row.findings
    assert [found.type for found in reports["s1"].found] == ["COUNT_MISMATCH", "DUPLICATES_FOUND", "HIGH_NULL_PERCENTAGE"]
    assert [found.type for found in reports["s2"].found] == ["DUPLICATES_FOUND", "HIGH_NULL_PERCENTAGE"]
    assert [(one.assertion, one.verdict) for one in reports["s1"].assertions] == [("No null values", "FAILED"), ("Something else", "UNCHECKED")]
    assert {column.column_name: column.null_count for column in reports["s1"].profile} == {"k": 0, "t": 2}
    assert [(side.side, side.row_count, len(side.sample_rows)) for side in reports["s1"].evidence] == [("source", 20, 10), ("target", 3, 3)]
    assert reports["s4"].found is None and reports["s4"].profile is None and reports["s4"].category == "NEGATIVE"

"""The compared answer is computed once and then read."""

import datetime as dt

from vintage.plans import gold

DAY = dt.datetime(2025, 3, 6)
LINES = ("source_file string, source_object string, version timestamp, landed_at timestamp, line_no bigint, "
         "series_id string, year string, period string, value string, footnote_codes string")


def test_the_answer_is_stored_before_it_is_compared(spark, tmp_path, monkeypatch):
    rows = [("f", "o", DAY, DAY, i, f"PRS{i}", "2020", "Q01", str(i), "") for i in range(3)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/pr_data_lines.parquet")
    compared, planted = [], gold.planted_parity
    monkeypatch.setattr(gold, "planted_parity", lambda session, primary: compared.append(primary) or planted(session, primary))
    assert tuple(gold.parity_detects_difference(spark, str(tmp_path)).first()) == ("planted", 1, 2, "FAIL")
    assert "Aggregate" not in compared[0]._jdf.queryExecution().executedPlan().toString()

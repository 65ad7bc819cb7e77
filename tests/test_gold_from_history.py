"""The gold tables read the stored history, not the landed lines again."""

import datetime as dt

from vintage.plans import gold

DAY = dt.datetime(2025, 3, 6)
LINES = ("source_file string, source_object string, version timestamp, landed_at timestamp, line_no bigint, "
         "series_id string, year string, period string, value string, footnote_codes string")
EMPTY = {
    "pr_series": "series_id string, sector_code string, class_code string, measure_code string, duration_code string, seasonal string, "
                 "base_year string, footnote_codes string, begin_year string, begin_period string, end_year string, end_period string",
    "population_payloads": "fetch_id bigint, fetched_at timestamp, source_url string, payload string",
    **{f"pr_{name}": f"{name}_code string, {name}_{text} string" for name, text in {
        "sector": "name", "measure": "text", "class": "text", "duration": "text", "seasonal": "text", "footnote": "text"}.items()}}


def test_gold_reads_the_open_rows_of_the_history(spark, tmp_path, monkeypatch):
    rows = [("f", "o", DAY, DAY, i, "PRS1", str(2020 + i // 4), f"Q0{i % 4 + 1}", str(i), "") for i in range(8)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/pr_data_lines.parquet")
    for name, schema in EMPTY.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def again(lines):
        raise AssertionError("landed lines are read again")

    monkeypatch.setattr(gold.hist, "current_snapshot", again)
    counts = {r.object: r.rows for r in gold.refresh_gold(spark, str(tmp_path)).collect()}
    assert (counts["yearly_stats"], counts["best_year"], counts["population_analysis"]) == (2, 1, 8)

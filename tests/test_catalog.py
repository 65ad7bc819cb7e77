"""Gold tables and views that other sessions find by name."""

from vintage.plans import catalog, gold, population


def test_published_gold_is_found_by_another_session(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    first = sorted(map(tuple, catalog.publish_gold(spark, folder, scratch).collect()))
    again = sorted(map(tuple, catalog.publish_gold(spark, folder, scratch).collect()))
    assert first == again and len(first) == 7
    other = spark.newSession()
    same = {"series_yearly_stats": gold.yearly_stats_job, "series_best_year": gold.best_year_job, "v_series_best_year": gold.best_year_job,
            "v_us_population_stats_2013_2018": population.us_population_stats, "v_series_q01_population": gold.series_population_slice}
    counts = {name: rows for name, _, rows in first}
    for name, job in same.items():
        found, expected = other.table(f"gold.{name}"), job(spark, folder)
        assert found.columns == expected.columns and found.dtypes == expected.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and counts[name] == expected.count()
    assert {t.name for t in other.catalog.listTables("gold") if t.tableType == "VIEW"} == set(catalog.VIEWS)

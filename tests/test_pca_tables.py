"""The tables whose principal components are reported, on rows made up for the tests."""

from cohortlab.plans import models
from cohortlab.plans.cohort import join_patient


def test_joined_tables_are_computed_once(spark, monkeypatch):
    # made up: repeated patients, patients without an id, and ones that a source lacks
    columns = "PatientID string, CenterID string, Outcome int, "
    s = {
        "clinical": spark.createDataFrame([("a", "A", 1, 50.0), ("a", "A", 1, 51.0), (None, "B", 0, 60.0), ("c", None, 0, None)], columns + "Age double"),
        "ct": spark.createDataFrame([("a", "A", 1, 1.0), (None, "B", 0, 2.0), (None, "C", 1, None), ("c", "A", 0, 4.0)], columns + "size double"),
        "pet": spark.createDataFrame([("a", "A", 0, 7.0), ("a", "A", 1, 8.0), (None, None, 0, 9.0)], columns + "size double"),
    }
    monkeypatch.setattr(models, "cleaned_sources", lambda _spark, _dir: s)
    tables = models.pca_datasets(spark, "")
    assert list(tables) == ["clinical", "ct", "pet", "all3", "clinical_ct"]
    for name, sources, rows in (("all3", ["clinical", "ct", "pet"], 6), ("clinical_ct", ["clinical", "ct"], 5)):
        expected = join_patient([s[x] for x in sources])
        assert tables[name].schema == expected.schema
        assert sorted(map(str, tables[name].collect())) == sorted(map(str, expected.collect())) and tables[name].count() == rows
        assert "Join" not in tables[name]._jdf.queryExecution().executedPlan().toString()

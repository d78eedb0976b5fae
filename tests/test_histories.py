"""Jobs that follow values over time: offense versions, weekly deaths, and changes since a backup."""
from datetime import date, timedelta

import pytest
from oracle import assert_same_rows, duck

from lakeforge.jobs import crime_history

STATE = "incident_number string, offense_code int, valid_from string, district string, reporting_area string, shooting string, ucr_part string, street string"


def state(extract, district, street=None, incident="I1", code=7):
    return incident, code, extract, district, None, None, None, street


def test_offense_versions(spark, tmp_path):
    rows = [state("e1", "A"), state("e2", "A"), state("e4", "B"), state("e5", None), state("e6", None), state("e7", "A"), state("e2", "C", incident="I2")]
    got = crime_history.add_extracts(spark, spark.createDataFrame(rows, STATE), str(tmp_path / "history"))
    assert sorted((r.incident_number, r.version, r.district, r.valid_from, r.valid_to) for r in got.collect()) == [
        ("I1", 1, "A", "e1", "e4"), ("I1", 2, "B", "e4", "e5"), ("I1", 3, None, "e5", "e7"), ("I1", 4, "A", "e7", None), ("I2", 1, "C", "e2", None)]
    assert crime_history.add_extracts(spark, spark.createDataFrame([], STATE), str(tmp_path / "none")).count() == 0

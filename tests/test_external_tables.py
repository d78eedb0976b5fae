import os

import pytest
from lake_fixture import write_text_files
from oracle import rows_of_spark

from lakeforge.jobs import cars
from lakeforge.plans import workspace


def _data_files(path):
    local = path[len("file:"):] if path.startswith("file:") else path
    return sorted(f for f in os.listdir(local) if not f.startswith((".", "_")))


def test_car_orc_external_table_checks_declared_columns(spark, tables):
    db = workspace.fresh_database(spark, "cars")
    text = write_text_files(tables, "car_lines")
    converted = cars.text_to_orc(spark, text, db)
    location = cars.table_location(spark, f"{db}.car_models")
    external = cars.external_orc_table(spark, f"{db}.cars_ext", location)
    assert sorted(rows_of_spark(external), key=repr) == sorted(rows_of_spark(converted), key=repr)
    spark.sql(f"DROP TABLE {db}.cars_ext")
    assert _data_files(location)
    wrong = [("name", "string"), ("miles_per_galon", "int")]
    with pytest.raises(cars.DeclaredColumnsMissing):
        cars.external_orc_table(spark, f"{db}.cars_wrong", location, wrong)
    assert not spark.catalog.tableExists(f"{db}.cars_wrong")
    cars.text_to_orc(spark, text, db)
    assert spark.table(f"{db}.car_models").count() == converted.count()

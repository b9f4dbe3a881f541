"""Admin, audit and access jobs against reference SQL, plus edge cases."""

import pytest

from tests.conftest import  sf_dir
from tourspark.operators import audit as aud
from tourspark.sources.tables import MissingTableError, read_table


def test_missing_table_raises_distinct_error(spark):
    with pytest.raises(MissingTableError) as err:
        read_table(spark, sf_dir("sf0.001"), "hotels")
    assert "hotels" in str(err.value)


def test_actor_names_never_borrow_an_employee_name_for_customers(spark):
    logs = spark.createDataFrame([(1, 7, "customer"), (2, 7, None), (3, 7, "employee"), (4, None, None), (5, 99, None)],
                                 "log_id long, performed_by long, actor_type string")
    emps = spark.createDataFrame([(7, "Staff Seven")], "employee_id long, full_name string")
    got = {r.log_id: r.performed_by_name for r in aud.with_actor_names(logs, emps).collect()}
    assert got == {1: "7", 2: "Staff Seven", 3: "Staff Seven", 4: None, 5: "99"}

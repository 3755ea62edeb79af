"""Loading with declared schemas, defaults, and conversion of JDBC types."""

import datetime as dt

from tests.conftest import data_dir
from workledger.sources.jdbc import conform_jdbc
from workledger.sources.tables import apply_defaults, load_tables, read_table


def test_absent_table_loads_empty_with_schema(spark):
    df = read_table(spark, data_dir("sf0.001"), "countries")
    assert df.count() == 0
    assert df.columns == ["id", "english_name"]


def test_declared_types_are_kept(spark):
    db = load_tables(spark, data_dir("sf0.001"), ["day_entries", "commands"])
    types = dict(db["day_entries"].dtypes)
    assert types["start"] == "int" and types["id"] == "bigint" and types["date"] == "date"
    assert dict(db["commands"].dtypes)["ts"] == "timestamp_ntz"


def test_omitted_column_gets_default_but_explicit_null_stays(spark):
    rows = spark.createDataFrame([(1, None), (2, True)], "id long, invoiced boolean")
    with_column = apply_defaults(rows, "day_entries")
    without = apply_defaults(rows.drop("invoiced"), "day_entries")
    assert [r.invoiced for r in with_column.orderBy("id").collect()] == [None, True]
    assert [r.invoiced for r in without.collect()] == [False, False]
    pay = apply_defaults(spark.createDataFrame([(1,)], "id long"), "payments")
    assert pay.first().amount == 0.0
    links = apply_defaults(spark.createDataFrame([(1,)], "id long"), "address_links")
    assert links.first().type == "seat"


def test_jdbc_time_and_integer_columns_are_converted(spark):
    # Made-up rows shaped as the JDBC source returns them: int ids, TIME as timestamps.
    raw = spark.createDataFrame(
        [(7, 3, dt.date(2024, 1, 2), dt.datetime(1970, 1, 1, 9, 30, 5), None, True)],
        "id int, task_id int, date date, start timestamp, stop timestamp, invoiced boolean",
    )
    out = conform_jdbc(raw, "day_entries").first()
    assert (out.id, out.task_id, out.start, out.stop, out.invoiced) == (7, 3, 34205, None, True)
    assert dict(conform_jdbc(raw, "day_entries").dtypes)["id"] == "bigint"

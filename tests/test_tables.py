from workledger.schema import TABLES
from workledger.sources.tables import read_table


def test_files_with_different_columns_keep_their_values(spark, tmp_path):
    path = f"{tmp_path}/day_entries.parquet"
    spark.sql("select 1L id, 10 start").write.parquet(path)
    spark.sql("select 2L id, 20 start, 99 stop, true invoiced").write.mode("append").parquet(path)
    rows = {r["id"]: r for r in read_table(spark, str(tmp_path), "day_entries").collect()}
    assert (rows[2]["stop"], rows[2]["invoiced"]) == (99, True)
    assert rows[1]["start"] == 10 and rows[1]["stop"] is None


def test_columns_that_no_file_has_get_their_default(spark, tmp_path):
    spark.sql("select 1L id").write.parquet(f"{tmp_path}/day_entries.parquet")
    row = read_table(spark, str(tmp_path), "day_entries").first()
    defaults = {c.name: c.default for c in TABLES["day_entries"].columns if c.name != "id"}
    assert {name: row[name] for name in defaults} == defaults

import time

from weir.tables import Warehouse, load_table, read_parquet


def test_schema_is_reused_until_the_file_changes(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "a")], "k long, v string").coalesce(1).write.parquet(str(tmp_path / "dir"))
    part = next((tmp_path / "dir").glob("*.parquet"))
    part.rename(path)
    assert read_parquet(spark, path).columns == ["k", "v"]
    assert read_parquet(spark, path).collect()[0].v == "a"
    time.sleep(0.01)
    spark.createDataFrame([(2, 3.5, "b")], "k long, x double, v string").coalesce(1).write.parquet(str(tmp_path / "dir2"))
    next((tmp_path / "dir2").glob("*.parquet")).replace(path)
    again = read_parquet(spark, path)
    assert again.columns == ["k", "x", "v"] and again.collect()[0].x == 3.5


def test_directories_and_warehouse(spark, sf0001, tmp_path):
    d = str(tmp_path / "ds_item.parquet")
    spark.read.parquet(f"{sf0001}/ds_item.parquet").write.parquet(d)
    assert load_table(spark, str(tmp_path), "ds_item").count() == spark.read.parquet(d).count()
    wh = Warehouse(spark, sf0001)
    assert wh.store_sales is wh.store_sales
    assert "ss_net_paid" in wh.store_sales.columns

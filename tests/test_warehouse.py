"""The warehouse never writes to data it adopted, and replaces tables in one switch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderwell.plans.loads import evolve_append
from orderwell.plans.warehouse import PART, Warehouse


def _forget(wh: Warehouse) -> None:
    """As in a new process, the catalog knows no table of the warehouse; the files stay."""
    for table in wh.spark.catalog.listTables(wh.database):
        wh.spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {wh.name(table.name)}")


def _listing(folder: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.path.getmtime(p)
    return out


def test_adopted_data_is_never_written(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(10).select(F.col("id").cast("string").alias("k")).write.parquet(source)
    before = _listing(source)
    wh = Warehouse.create(spark)
    wh.adopt("t", source)
    assert not wh.owns("t")
    wh.append("t", spark.range(3).select(F.col("id").cast("string").alias("k")))
    assert wh.owns("t")
    assert wh.read("t").count() == 13
    assert _listing(source) == before
    assert spark.read.parquet(source).count() == 10


def test_replace_switches_location_and_keeps_old_files(spark):
    wh = Warehouse.create(spark)
    wh.replace("t", spark.range(5).select(F.col("id").alias("v")))
    first = wh.table_location("t")
    wh.replace("t", spark.range(2).select(F.col("id").alias("v")), comment="rebuilt")
    second = wh.table_location("t")
    assert first != second
    assert wh.read("t").count() == 2
    assert spark.read.parquet(first).count() == 5
    assert wh.table_comment("t") == "rebuilt"


def test_a_lasting_warehouse_is_found_again(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path), "lasting_test")
    day = F.expr("date'2026-03-01' + int(id % 2)").alias("day")
    wh.replace("plain", spark.range(4))
    wh.replace("plain", spark.range(6))
    wh.replace("daily", spark.range(10).select("id", day), partition_by=("day",))
    wh.append("daily", spark.range(3).select("id", day), partition_by=("day",))
    wh.replace_parts("parted", spark.range(8).withColumn(PART, F.expr("int(id % 2)")), {0: "even", 1: "odd"})
    _forget(wh)
    again = Warehouse.open(spark, str(tmp_path), "lasting_test")
    assert [again.read(t).count() for t in ("plain", "daily", "parted")] == [6, 13, 8]
    assert again.read("parted").columns == ["id"]
    assert [(p.label, p.rows) for p in again.parts("parted")] == [("even", 4), ("odd", 4)]


def test_added_columns_are_found_again(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path), "columns_test")
    wh.replace("t", spark.range(4))
    evolve_append(wh, "t", spark.range(2).withColumn("channel", F.lit("web")))
    _forget(wh)
    again = Warehouse.open(spark, str(tmp_path), "columns_test").read("t")
    assert again.columns == ["id", "channel"]
    assert again.where("channel = 'web'").count() == 2 and again.count() == 6


def test_only_two_versions_are_kept(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    before = _listing(source)
    wh = Warehouse.open(spark, str(tmp_path / "wh"), "expiry_test")
    wh.adopt("t", source)
    places = []
    for size in range(4):
        wh.replace("t", spark.range(size))
        places.append(wh.table_location("t").removeprefix("file:"))
    assert [os.path.exists(place) for place in places] == [False, False, True, True]
    assert _listing(source) == before
    assert wh.unused_folders() == []


def test_folders_of_earlier_processes_are_listed_not_removed(spark, tmp_path, monkeypatch):
    wh = Warehouse.open(spark, str(tmp_path), "unused_test")
    places = []
    for size in range(4):
        monkeypatch.setattr("orderwell.plans.warehouse._written", {})  # as each run is a process of its own
        wh.replace("t", spark.range(size))
        wh.replace_parts("p", spark.range(5).withColumn(PART, F.lit(size)), {size: None})
        places.append(wh.table_location("t"))
    assert [p for p in wh.unused_folders() if "/t/" in p] == sorted(places[:2])
    assert len([p for p in wh.unused_folders() if "/p/" in p]) == 2
    assert all(os.path.exists(place.removeprefix("file:")) for place in places)

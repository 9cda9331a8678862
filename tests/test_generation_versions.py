"""The history of delivered values: short made-up deliveries, and the state after each real one."""

from __future__ import annotations

from pyspark.sql import functions as F

from solvolt.operators import generation as gen_ops
from solvolt.plans import solar
from solvolt.sources.tables import HOUR_COLUMNS, read_table


def test_values_hold_until_a_delivery_changes_them(spark):
    deliveries = [("x/a.csv", 5.0, None), ("b.csv", 5.0, None), ("y/c.csv", 6.0, 1.0), ("d.csv", 5.0, None), ("e.csv", 5.0, None)]
    rows = [(name, " P ", "2024-07-01", first, second, *[0.0] * 22) for name, first, second in deliveries]
    rows.append(("z/c.csv", "P", "2024-07-01", None, 2.0, *[0.0] * 22))
    gen = spark.createDataFrame(rows, f"src_file string, plant string, day string, {', '.join(f'{name} double' for name in HOUR_COLUMNS)}")
    got = gen_ops.generation_versions(gen, spark.createDataFrame([("P",)], "plant string"))
    by_hour = {k: [tuple(r)[2:] for r in got.where(F.hour("ts") == k).orderBy("valid_from").collect()] for k in (1, 2, 0)}
    assert by_hour[1] == [(5.0, "a.csv", "c.csv"), (6.0, "c.csv", "d.csv"), (5.0, "d.csv", None)]
    assert by_hour[2] == [(None, "a.csv", "c.csv"), (2.0, "c.csv", "d.csv"), (None, "d.csv", None)]
    assert by_hour[0] == [(0.0, "a.csv", None)] and got.count() == 28


def test_any_earlier_state_can_be_read_back(spark, sf_small):
    gen, sites = read_table(spark, sf_small, "gen_daily"), read_table(spark, sf_small, "plant_sites")
    versions = solar.generation_versions(spark, sf_small).toPandas()
    files = sorted({r[0].rsplit("/", 1)[-1] for r in gen.select("src_file").distinct().collect()})
    for last in (files[0], files[len(files) // 2], files[-1]):
        state = gen_ops.ingest_generation(gen.where(F.substring_index("src_file", "/", -1) <= last), sites).toPandas()
        held = versions[(versions["valid_from"] <= last) & (versions["valid_to"].isna() | (versions["valid_to"] > last))]
        both = held.merge(state, on=["plant", "ts"], how="outer", indicator=True)
        assert (both["_merge"] == "both").all() and len(held) == len(state) > 0
        assert both["power_mwh_x"].fillna(-1).tolist() == both["power_mwh_y"].fillna(-1).tolist()
    assert versions["valid_to"].notna().any()

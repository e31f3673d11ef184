import pytest

from sanitas.session import checkpoint_root, read_if_present, run_folder, spread


def test_run_folders_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_only_a_missing_table_reads_as_empty(spark, scratch):
    assert read_if_present(spark, f"{scratch}/none", "id long").count() == 0
    spark.range(3).write.parquet(f"{scratch}/some")
    assert read_if_present(spark, f"{scratch}/some", "id long").count() == 3
    with open(f"{scratch}/damaged.parquet", "w") as file:
        file.write("no table")
    with pytest.raises(Exception):
        read_if_present(spark, f"{scratch}/damaged.parquet", "id long").collect()


def test_spread_leaves_wide_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide

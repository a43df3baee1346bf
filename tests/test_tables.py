"""Extracts whose files lack a declared column or store it with another type are refused."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinic_workload.sources.tables import SchemaMismatch, read_table

WHOLE = pa.table({"specialty_c": pa.array([1], pa.int32()), "name": ["a"], "more": [1]})


def test_every_part_file_is_checked(spark, scratch):
    folder = f"{scratch}/specialties.parquet"
    os.makedirs(folder)
    pq.write_table(WHOLE, f"{folder}/part-0.parquet")
    pq.write_table(WHOLE.drop(["more"]), f"{folder}/part-1.parquet")
    assert read_table(spark, scratch, "specialties").count() == 2
    pq.write_table(WHOLE.drop(["name"]), f"{folder}/part 2.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_table(spark, scratch, "specialties")


def test_replaced_extract_is_checked_again(spark, scratch):
    path = f"{scratch}/specialties.parquet"
    pq.write_table(WHOLE, path)
    read_table(spark, scratch, "specialties")
    pq.write_table(pa.table({"specialty_c": ["1"], "name": ["a"]}), path)
    with pytest.raises(SchemaMismatch, match="specialty_c is string"):
        read_table(spark, scratch, "specialties")

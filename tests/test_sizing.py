from carebase.sources import sizing


def test_parts_follow_the_rows_and_settings_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 5)
    keys = [*sizing.BOUNDS, sizing.PARTITIONS]
    before = [spark.conf.get(k, None) for k in keys]
    spark.range(100).withColumnRenamed("id", "patient_id").write.parquet(f"{tmp_path}/patients.parquet")

    @sizing.sized_by("patients")
    def job(spark, base_dir):
        return int(spark.conf.get(sizing.PARTITIONS)), {k: spark.conf.get(k) for k in sizing.BOUNDS}

    assert job(spark, str(tmp_path)) == (20, sizing.BOUNDS)
    assert [spark.conf.get(k, None) for k in keys] == before

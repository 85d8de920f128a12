"""Writing range partitions."""

from pyspark.sql import DataFrameWriter

from starloom.operators import partitions as P


def test_partitions_are_written_without_sorting_rows(spark, tmp_path, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(setting)
    P.partition_write(spark.range(40), "id", [10, 20, 30], P.RIGHT, str(tmp_path / "table"))
    assert seen == [5]  # more than the four partitions, so all of a task's files stay open
    assert spark.conf.get(setting) == before
    counts = spark.read.parquet(str(tmp_path / "table")).groupBy(P.PARTITION_COL).count().collect()
    assert {r[0]: r[1] for r in counts} == {1: 10, 2: 10, 3: 10, 4: 10}

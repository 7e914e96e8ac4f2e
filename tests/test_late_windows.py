"""Streams that get one reading at a time give the rows of the batch forms, which replay the order of arrival."""

import pytest

from tidepool.plans import sensors
from tidepool.streaming import late_windows

SCHEMA = "reading_id long, sensor_id string, reading_ms long, temperature double"


def streamed(spark, folder, build, readings, stops):
    """Run ``build`` over one file per reading, stopping and restarting after ``stops`` of them."""
    for part in (readings[:stops], readings[stops:]):
        for row in part:
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
        build(stream).writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(
            f"{folder}/out").awaitTermination()
    return spark.read.parquet(f"{folder}/out")


@pytest.mark.parametrize("stream, batch", [(late_windows.window_updates_stream, sensors.window_updates),
                                           (late_windows.early_results_stream, sensors.early_results)])
def test_equals_batch(spark, tmp_path, stream, batch):
    seconds = [(1, "a"), (12, "a"), (16, "b"), (8, "a"), (21, "a"), (9, "a"), (15, "b"), (40, "b"), (33, "a")]
    # The last reading, an hour later, closes all windows but its own.
    readings = [(i, sensor, 1_000_000_000 + (second - 10) * 1000, 1.0) for i, (second, sensor) in enumerate([*seconds, (3600, "end")])]
    found = streamed(spark, tmp_path, stream, readings, 4)
    wanted = batch(spark.createDataFrame(readings, SCHEMA)).where("sensor_id != 'end'")
    found = found.where("sensor_id != 'end'")
    assert sorted(map(str, found.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))

"""Uploads are stored compressed."""

import os

from pyspark.sql import functions as F

from snapline.sources.schemas import SCHEDULE_ROWS
from snapline.sources.uploads import write_uploads


def test_uploads_take_less_room_than_their_text(spark, tmp_path):
    name = F.concat(F.lit("Harbour venue "), F.col("id") % 10)
    columns = [(name if f.name.endswith("_name") else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEDULE_ROWS.fields]
    write_uploads(spark.range(0, 2000, 1, 1).select(*columns), f"{tmp_path}/uploads")
    sizes = [os.path.getsize(f"{tmp_path}/uploads/{f}") for f in os.listdir(f"{tmp_path}/uploads") if f.startswith("part")]
    assert 0 < sum(sizes) < 2000 * len("Harbour venue 0")

"""A stream of landed files, stopped and restarted, ends with the batch result.

The files are made up for the tests (see ``test_ingest``); the newer version arrives
first, so the stream must keep it when the older one arrives later.
"""

import tempfile

from pyspark.sql import functions as F

from denryu.plans import ingest as I
from denryu.plans.star import Warehouse
from denryu.streaming.incremental import final_statuses, ingest_stream, read_arrivals
from tests.test_ingest import files


def test_stream_equals_batch(spark, files):
    landed, fetch = files
    root = tempfile.mkdtemp(prefix="denryu-stream-")
    batch = Warehouse(spark, f"{root}/batch")
    batch.init_tables()
    I.ingest_feed(batch, landed, fetch, "occto_intertie")
    expected = sorted(I.ingest_result(batch, "occto_intertie").collect())

    stream = Warehouse(spark, f"{root}/stream")
    stream.init_tables()
    arrivals, ckpt, status = f"{root}/arrivals", f"{root}/ckpt", f"{root}/status"
    newest_first = [landed.where(F.col("path").contains("/v2/")), landed.where(~F.col("path").contains("/v2/"))]
    for part in newest_first:
        part.write.mode("append").parquet(arrivals)
        ingest_stream(read_arrivals(spark, arrivals), fetch, stream, ckpt, status,
                      sources=("occto_intertie",)).awaitTermination()
    got = sorted(I.ingest_result(stream, "occto_intertie").collect())
    assert got == expected
    statuses = final_statuses(spark, status)
    assert statuses.count() == 3
    assert statuses.groupBy("path").count().where("count > 1").count() == 0

"""The streaming ingest: a stop and restart equals one uninterrupted run."""

from pyspark.sql import functions as F

from helpers import bag
from ledgerline.sources import tables
from ledgerline.streaming.events import dead_letters, stream_bronze_rows
from ledgerline.streaming.ingest import deliver, read_bronze, read_dead_letters, run_ingest
from ledgerline.streaming.queries import stream_paths

FIELDS = ["event_id", "transaction_id", "account_id", "customer_id", "amount", "currency",
          "transaction_type", "channel", "merchant", "event_ts"]


def test_restart_from_checkpoint(spark, small_dir, tmp_path):
    msgs = tables.messages(spark, small_dir)
    paths = stream_paths(str(tmp_path / "ingest"))
    order = F.struct("publish_ts", "msg_id")
    cut = msgs.orderBy("publish_ts", "msg_id").select(order.alias("o")).collect()
    split = cut[len(cut) // 2].o
    boundary = F.struct(F.lit(split.publish_ts).alias("publish_ts"),
                        F.lit(split.msg_id).alias("msg_id"))
    deliver(msgs.filter(order <= boundary), paths.bus)
    for q in run_ingest(spark, paths):
        q.awaitTermination()
    deliver(msgs.filter(order > boundary), paths.bus)
    for q in run_ingest(spark, paths):
        q.awaitTermination()
    got = read_bronze(spark, paths.bronze).select(*FIELDS).collect()
    expected = stream_bronze_rows(msgs).select(*FIELDS).collect()
    assert bag(got) == bag(expected)
    dead = read_dead_letters(spark, paths.dead_letters).collect()
    assert bag(dead) == bag(dead_letters(msgs).collect())

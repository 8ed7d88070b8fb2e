import datetime as dt
import os
import tempfile

from tessera.streaming import alerts as live


def _publish(spark, folder, batch, values):
    spark.createDataFrame([(v,) for v in values], "value string").write.mode("overwrite").json(f"{folder}/batch={batch}")


def test_decode_rejects_bad_messages(spark):
    # made-up alert messages, some deliberately malformed
    values = [
        '{"type":"common_fatal_error","start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z","errorCount":11}',
        '{"type":"bundle_id_fatal_error","bundle_id":"b","start":"2026-03-02T13:00:00.000Z","end":"2026-03-02T14:00:00.000Z","errorCount":3}',
        "not json",
        "[1, 2]",
        '{"type":"common_fatal_error","start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z"}',
        '{"type":"common_fatal_error","start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z","errorCount":11,"x":1}',
        '{"type":"common_fatal_error","start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z","errorCount":"11"}',
        '{"type":"common_fatal_error","start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z","errorCount":11.5}',
    ]
    msgs = spark.createDataFrame([(v, 0) for v in values], "value string, _batch long")
    events, rejected = live.decode_alerts(msgs)
    assert events.count() == 2
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["not a JSON object", "not a JSON object", "unexpected keys", "unexpected keys", "count is not an integer",
         "count is not an integer"]
    )


def test_outbox_keeps_one_mail_per_window_with_latest_count(spark):
    root = tempfile.mkdtemp(prefix="outbox-")
    minute, mail, ckpt = (os.path.join(root, n) for n in ("minute", "mail", "ckpt"))
    w = '"start":"2026-03-02T13:40:00.000Z","end":"2026-03-02T13:41:00.000Z"'
    _publish(spark, minute, 0, ['{"type":"common_fatal_error",' + w + ',"errorCount":9}', "garbage"])
    live.start_notifier(spark, [minute], mail, ckpt).awaitTermination()
    assert live.read_outbox(spark, mail).count() == 0
    _publish(spark, minute, 1, ['{"type":"common_fatal_error",' + w + ',"errorCount":12}'])
    live.start_notifier(spark, [minute], mail, ckpt).awaitTermination()
    _publish(spark, minute, 2, ['{"type":"common_fatal_error",' + w + ',"errorCount":15}'])
    live.start_notifier(spark, [minute], mail, ckpt).awaitTermination()
    live.start_notifier(spark, [minute], mail, ckpt).awaitTermination()
    rows = live.read_outbox(spark, mail).collect()
    assert len(rows) == 1 and rows[0].errorCount == 15 and rows[0].bundle_id is None
    assert rows[0].start == dt.datetime(2026, 3, 2, 13, 40)
    assert rows[0].subject == "Alert common_fatal_error!"
    assert rows[0].body == (
        "Alert common_fatal_error!\nIn period from 2026-03-02T13:40:00.000Z to 2026-03-02T13:41:00.000Z\n15 errors received."
    )
    quarantined = live.Outbox(spark, mail).quarantine.read().collect()
    assert [r.value for r in quarantined] == ["garbage"]


def test_mail_names_the_bundle_behind_the_count(spark):
    # made-up alert messages
    w = '"start":"2026-03-02T13:00:00.000Z","end":"2026-03-02T14:00:00.000Z"'
    values = ['{"type":"bundle_id_fatal_error","bundle_id":"com.example.game",' + w + ',"errorCount":12}',
              '{"type":"bundle_id_fatal_error",' + w + ',"errorCount":11}', '{"type":"bundle_id_fatal_error",' + w + ',"errorCount":10}']
    events, _ = live.decode_alerts(spark.createDataFrame([(v, 0) for v in values], "value string, _batch long"))
    head = "Alert bundle_id_fatal_error!\nIn period from 2026-03-02T13:00:00.000Z to 2026-03-02T14:00:00.000Z\n"
    assert sorted(r.body for r in live.render_alerts(events).collect()) == [
        head + "11 errors received.", head + "12 errors received for com.example.game."]

"""Tests that streaming jobs apply default Spark settings and leave the session's configuration unchanged."""

from tests.builders import make_feed, append_to_feed, transaction
from txrisk.plans.scratch import create_scratch_table
from txrisk.session import JOB_DEFAULTS
from txrisk.streaming import alerts

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_job_settings(spark):
    return {name: spark.conf.get(name, None) for name in JOB_DEFAULTS}


def test_stream_uses_defaults_unless_overridden_by_session(spark, options):
    session = spark.newSession()
    captured_settings = []
    for name in JOB_DEFAULTS:
        session.conf.unset(name)
    session.conf.set(PARTITION_SIZE_SETTING, "1m")
    feed = make_feed(session)
    notifications = create_scratch_table(session, alerts.NOTIFICATIONS)
    append_to_feed(feed, [transaction(1)])

    def capture_settings(batch_df):
        captured_settings.append(get_job_settings(batch_df.sparkSession))

    alerts.start_fraud_volume_monitor(
        feed.stream(), notifications, options, scorer=capture_settings
    ).awaitTermination()
    assert captured_settings == [JOB_DEFAULTS | {PARTITION_SIZE_SETTING: "1m"}]
    assert get_job_settings(session) == dict.fromkeys(JOB_DEFAULTS) | {
        PARTITION_SIZE_SETTING: "1m"
    }

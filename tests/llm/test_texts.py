"""Tests for the size limit on Arrow batches sent to Python workers."""

from gridledger.llm.texts import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_SETTING, "16m")
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert default_session.conf.get(BATCH_SETTING) == str(BATCH_BYTES)
    assert configured_session.conf.get(BATCH_SETTING) == "16m"

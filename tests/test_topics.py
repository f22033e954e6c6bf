from unittest.mock import MagicMock

import pytest

from loadbay.sinks.topics import publish


def test_publish_parses_kafka_uri_into_connector_options():
    messages_df = MagicMock()
    publish(
        messages_df, "kafka://one.example:9092,two.example:9092/names"
    )  # Placeholder hostnames
    messages_df.write.format.assert_called_once_with("kafka")
    options = messages_df.write.format.return_value.options.call_args.kwargs
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "topic": "names",
    }


def test_publish_rejects_empty_topic():
    with pytest.raises(ValueError):
        publish(MagicMock(), "")

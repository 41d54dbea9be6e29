"""The command lines: job discovery and topic addresses."""
from creditflow.sources.topics import FileTopic, KafkaTopic
from creditflow.streaming.__main__ import topic


def test_topic_addresses(spark):
    kafka = topic(spark, "kafka://broker:9092/loan-requests", "x")
    assert isinstance(kafka, KafkaTopic) and kafka.name == "loan-requests"
    assert kafka.options["kafka.bootstrap.servers"] == "broker:9092"
    folder = topic(spark, "/shared/topics/requests", "loan-requests")
    assert isinstance(folder, FileTopic) and folder.path == "/shared/topics/requests"

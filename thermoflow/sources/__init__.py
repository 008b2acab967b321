"""Readers and writers: topic tables, Kafka, archive files and keyed-record sinks."""

"""Readers for the input tables and the Kafka topic, each with an explicit schema."""

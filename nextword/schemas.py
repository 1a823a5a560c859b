"""Schemas of the tables the library reads and produces."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw corpus: one text line per row number.
LINES = StructType([
    StructField("row_id", LongType(), False),
    StructField("value", StringType(), True),
])

# Re-delivered corpus lines.
LINE_UPDATES = StructType([
    StructField("row_id", LongType(), False),
    StructField("value", StringType(), True),
    StructField("delivered_at", TimestampType(), False),
])

# Typed yearly trigram records.
RECORDS = StructType([
    StructField("row_id", LongType(), False),
    StructField("w1", StringType(), True),
    StructField("w2", StringType(), True),
    StructField("w3", StringType(), True),
    StructField("year", IntegerType(), True),
    StructField("occurrences", LongType(), True),
    StructField("pages", LongType(), True),
    StructField("books", LongType(), True),
])

# Kept scores, the knowledge base.
SCORES = StructType([
    StructField("w1", StringType(), True),
    StructField("w2", StringType(), True),
    StructField("w3", StringType(), True),
    StructField("prob", DoubleType(), True),
])

# The six counts of every trigram.
STATS = StructType([
    StructField("w1", StringType(), True),
    StructField("w2", StringType(), True),
    StructField("w3", StringType(), True),
    StructField("n1", LongType(), True),
    StructField("n2", LongType(), True),
    StructField("n3", LongType(), True),
    StructField("c0", LongType(), True),
    StructField("c1", LongType(), True),
    StructField("c2", LongType(), True),
])

# Next-word requests logged by a prediction service.
REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("session_id", LongType(), False),
    StructField("requested_at", TimestampType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("w1", StringType(), True),
    StructField("w2", StringType(), True),
    StructField("k", IntegerType(), True),
    StructField("next_word", StringType(), True),
])

TRIGRAM = ["w1", "w2", "w3"]
CONTEXT = ["w1", "w2"]

"""Syslog and API access reports over the whole cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlog.functions.logtypes import API_ACCESS, SYSLOG
from termlog.operators import syslog as S
from termlog.operators.events import flattened_log
from termlog.queries.cells import cells

SYSLOG_QUALIFIER = "p-syslog-json-1"
API_QUALIFIER = "p-api_access-json-1"


def syslog_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flattened_log(cells(spark, tables_dir), SYSLOG, SYSLOG_QUALIFIER)


def api_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flattened_log(cells(spark, tables_dir), API_ACCESS, API_QUALIFIER)


def syslog_severity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syslog messages per host, UTC hour and severity."""
    return S.severity_hourly(syslog_events(spark, tables_dir))


def syslog_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-hours whose error count far exceeds the host's usual hourly level."""
    return S.error_bursts(syslog_events(spark, tables_dir))


def syslog_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates, learned from the messages, and their counts."""
    return S.message_templates(syslog_events(spark, tables_dir))


def api_endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, server errors and p95 latency per API endpoint and UTC day."""
    return S.endpoint_latency(api_events(spark, tables_dir))


def api_client_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API calls and bytes per client and UTC day."""
    return S.client_usage(api_events(spark, tables_dir))

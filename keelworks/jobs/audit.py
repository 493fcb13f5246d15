"""Audit the current contents of a stored fragment table."""

from pyspark.sql import DataFrame, SparkSession

from keelworks.layouts import TableSpec
from keelworks.operators.fragments import LITERAL, PATTERN
from keelworks.operators.reconcile import fragment_counts, validate_fragments
from keelworks.sources.stored import StoredTable

_DOCUMENT_COLUMNS = {"memo": "string", "header_id": "bigint"}
AUDIT_COUNTS = TableSpec(
    {
        **_DOCUMENT_COLUMNS,
        "fragments": "bigint",
        "zero_length": "bigint",
        "null_fragments": "bigint",
    }
)
AUDIT_FINDINGS = TableSpec(
    {
        **_DOCUMENT_COLUMNS,
        "no": "bigint",
        "finding": "string",
        "stored_rows": "bigint",
        "fragment_len": "bigint",
    }
)


class AuditReport:
    """The ``counts`` and ``findings`` tables of an audit, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = StoredTable(spark, f"{path}/counts", AUDIT_COUNTS)
        self.findings = StoredTable(spark, f"{path}/findings", AUDIT_FINDINGS)


def audit_fragments(
    fragments: DataFrame,
    totals: DataFrame,
    report: AuditReport,
    totals_strategy: str = LITERAL.memo,
    comparison_strategy: str | None = PATTERN.memo,
) -> None:
    """Overwrite the report with ``fragment_counts`` and ``validate_fragments`` results. No text is re-split."""
    report.counts.replace(fragment_counts(fragments))
    report.findings.replace(
        validate_fragments(fragments, totals, totals_strategy, comparison_strategy)
    )

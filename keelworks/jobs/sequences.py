"""A persistent id sequence that can be shared by multiple tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from keelworks.layouts import TableSpec
from keelworks.operators.numbering import IdSequence, reserve_sequence_ids
from keelworks.sources.stored import StoredTable

_RESERVATIONS = TableSpec(
    {"target": "string", "source_id": "bigint", "draws": "bigint", "first_id": "bigint"}
)


class SharedSequence:
    """An id sequence persisted independently of the tables that use it, with a log of reserved id ranges."""

    def __init__(
        self, spark: SparkSession, path: str, initial: IdSequence = IdSequence()
    ):
        self._ledger = StoredTable(spark, path, _RESERVATIONS)
        self._initial = initial

    @property
    def state(self) -> IdSequence:
        saved_state = self._ledger.notes.get("sequence")
        return IdSequence(**saved_state) if saved_state else self._initial

    def advance_to(self, next_state: IdSequence) -> None:
        """Persist the sequence state. Call before publishing rows, so a failure may skip ids but never reuses them."""
        self._ledger.note(sequence=asdict(next_state))

    def reserve(self, target: str, requests_df: DataFrame) -> None:
        """Reserve ``draws`` ids per ``source_id`` for the ``target`` table, in ``source_id`` order."""
        reserved_df, next_state = reserve_sequence_ids(
            requests_df, "source_id", self.state, col("draws")
        )
        self._ledger.append(
            reserved_df.withColumn("target", lit(target)), sequence=asdict(next_state)
        )

    def ids(self) -> DataFrame:
        """Return every reserved ``id`` with its ``target``, ``source_id`` and ``ordinal`` within the reservation."""
        ordinal = explode(sequence(lit(1), "draws")).alias("ordinal")
        reserved_id = col("first_id") + (col("ordinal") - 1) * self.state.step
        exploded_df = self._ledger.read().filter("draws > 0").select("*", ordinal)
        return exploded_df.select(
            "target", "source_id", "ordinal", reserved_id.alias("id")
        )

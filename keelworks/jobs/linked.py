"""Load a hierarchy of parent-child tables from staged rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from keelworks.layouts import QUARANTINED_ROWS, STAGED_ROWS
from keelworks.operators.linked import TIERS, classify_linked_rows
from keelworks.operators.numbering import fill_identity
from keelworks.scratch import materialize
from keelworks.sources.stored import StoredTable


class LinkedTables:
    """One table per tier, ordered from parent to child, plus a ``quarantine`` table for rejected rows."""

    def __init__(self, spark: SparkSession, path: str, tiers: Sequence[int] = TIERS):
        self.tiers = {
            tier: StoredTable(spark, f"{path}/tier{tier}", STAGED_ROWS)
            for tier in tiers
        }
        self.quarantine = StoredTable(spark, f"{path}/quarantine", QUARANTINED_ROWS)

    def all_rows(self) -> DataFrame:
        """Return the union of all tier tables and the quarantine table, with a ``status`` column."""
        tier_dfs = [
            table.read().withColumn("status", lit("loaded"))
            for table in self.tiers.values()
        ]
        return reduce(DataFrame.union, tier_dfs, self.quarantine.read())


def load_linked_tables(staged_df: DataFrame, tables: LinkedTables) -> None:
    """Overwrite the tier tables with the valid staged rows and quarantine the rest.

    Missing ids are generated above the maximum supplied id.
    """
    classified_df = materialize(classify_linked_rows(staged_df, list(tables.tiers)))
    valid_df = classified_df.filter("status = 'loaded'")
    generated_ids_df = fill_identity(
        valid_df.filter(isnull("id")), "id", ["row_no"], ["tier"], taken=classified_df
    )
    keyed_df = valid_df.filter(isnotnull("id")).union(
        materialize(generated_ids_df.drop("is_generated"))
    )
    for tier, table in tables.tiers.items():
        table.replace(keyed_df.filter(col("tier") == tier))
    tables.quarantine.replace(classified_df.filter("status <> 'loaded'"))

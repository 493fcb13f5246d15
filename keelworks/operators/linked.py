"""Validate staged rows for a chain of tables in which each table references the previous one."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from keelworks.functions.columns import first_matching_condition
from keelworks.layouts import STAGED_ROWS
from keelworks.operators.constraints import exceeds_byte_limits
from keelworks.operators.keyed import flag_duplicates, aggregate_by_key
from keelworks.operators.relational import union_by_name

TIERS = (1, 2, 3)

_PARENT_KEY = ["tier", "parent_id"]


def split_tiers(staged: DataFrame, tiers: Sequence[int] = TIERS) -> list[DataFrame]:
    return [staged.filter(col("tier") == tier) for tier in tiers]


def classify_linked_rows(staged: DataFrame, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Return the rows in ``tiers`` with a ``status``: 'too_long', 'no_parent', 'repeated_id' or 'loaded'.

    Rejections cascade because only a loaded row can be a parent. Child rows are unaffected by which
    duplicate of an id is loaded, so duplicates are flagged once, at the end.
    """
    parent_key_dfs = [staged.selectExpr("tier", "id AS parent_id").filter("false")]
    for tier, next_tier in pairwise(tiers):
        valid_df = _with_reject_reason(
            staged.filter(col("tier") == tier), parent_key_dfs[-1], tiers[0]
        ).filter("fault IS NULL")
        parent_keys = valid_df.select(
            lit(next_tier).alias("tier"), col("id").alias("parent_id")
        )
        parent_key_dfs.append(aggregate_by_key(parent_keys, _PARENT_KEY))

    checked = _with_reject_reason(
        staged.filter(col("tier").isin(*tiers)), union_by_name(parent_key_dfs), tiers[0]
    )
    dedup_key = when(isnull("fault") & isnotnull("id"), struct("tier", "id"))
    flagged = flag_duplicates(checked, dedup_key, "row_no", "repeated")
    status = coalesce("fault", when(col("repeated"), "repeated_id").otherwise("loaded"))
    return flagged.select(*staged.columns, status.alias("status"))


def _with_reject_reason(
    df: DataFrame, parent_keys: DataFrame, first_tier: int
) -> DataFrame:
    """Add a ``fault`` column with each row's reject reason, if any. Duplicate ids are not checked."""
    byte_limits = STAGED_ROWS.byte_limits
    reject_conditions = {
        "too_long": exceeds_byte_limits(struct(*byte_limits), byte_limits),
        "no_parent": (col("tier") != first_tier)
        & isnotnull("parent_id")
        & isnull("has_parent"),
    }
    joined = df.join(
        parent_keys.withColumn("has_parent", lit(True)), _PARENT_KEY, "left"
    )
    return joined.select(
        *df.columns, first_matching_condition(reject_conditions).alias("fault")
    )

"""Export schema scripts as text files to a new directory, partitioned as ``owner=<name>``."""

from pyspark.sql import DataFrame

from keelworks.operators.numbering import add_row_numbers_presorted
from keelworks.operators.scripts import object_definitions, build_schema_script
from keelworks.scratch import persisted
from keelworks.sources.text import write_ordered_text, write_sorted_text


def export_script(
    objects_df: DataFrame,
    constraints_df: DataFrame,
    output_path: str,
    drops: bool = True,
    prompts: bool = True,
) -> DataFrame:
    """Write each owner's schema rebuild script and return its lines with ``line_no``, sorting only once."""
    with persisted(
        build_schema_script(objects_df, constraints_df, drops, prompts)
    ) as lines_df:
        write_sorted_text(lines_df, output_path, partition_by=["owner"])
        return add_row_numbers_presorted(lines_df, ["owner"], "line_no").select(
            "owner", "line_no", "line"
        )


def export_definitions(
    objects_df: DataFrame, constraints_df: DataFrame, output_path: str
) -> DataFrame:
    """Write each owner's plain DDL statements and return them."""
    statements_df = object_definitions(objects_df, constraints_df)
    lines_df = statements_df.selectExpr("owner", "ordinal", "statement AS line")
    write_ordered_text(lines_df, ["ordinal"], output_path, partition_by=["owner"])
    return statements_df

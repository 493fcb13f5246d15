"""Queries over a database catalog: foreign key dependencies and DDL script generation."""

from pyspark.sql import DataFrame, SparkSession

from keelworks.jobs import schema_export
from keelworks.operators import definitions, dependencies
from keelworks.scratch import new_scratch_path
from keelworks.sources.inputs import read_input


def export_schema_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each owner's drop-and-create script as text and return its lines."""
    return schema_export.export_script(
        *_read_catalog(spark, data_dir), new_scratch_path(spark, "scripts")
    )


def export_object_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each owner's sequence, table and index DDL as text and return the statements."""
    return schema_export.export_definitions(
        *_read_catalog(spark, data_dir), new_scratch_path(spark, "scripts")
    )


def render_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a CREATE TABLE statement for each table."""
    return definitions.render_ddl(*_read_catalog(spark, data_dir))


def clean_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each index and sequence definition to a single line."""
    return definitions.clean_definitions(read_input(spark, data_dir, "catalog_objects"))


def standalone_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table with the indexes that its CREATE TABLE statement does not create."""
    return definitions.indexes_per_table(*_read_catalog(spark, data_dir))


def comment_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a COMMENT statement for each table or column comment."""
    return definitions.comment_statements(
        read_input(spark, data_dir, "catalog_objects")
    )


def reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign key with its child and parent tables."""
    return dependencies.reference_edges(
        read_input(spark, data_dir, "catalog_constraints")
    )


def root_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user tables that have no foreign keys and can therefore be loaded first."""
    return dependencies.root_nodes(*_read_catalog(spark, data_dir))


def walk_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the foreign key graph from the root tables and return the last node of each path."""
    edges = reference_edges(spark, data_dir)
    return dependencies.traverse_hierarchy(root_tables(spark, data_dir), edges).drop(
        "path"
    )


def flag_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path from a root table that ends in a cycle."""
    return dependencies.find_cycles(
        root_tables(spark, data_dir), reference_edges(spark, data_dir)
    )


def dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which each owner's tables can be created and dropped."""
    return dependencies.dependency_order(*_read_catalog(spark, data_dir))


def table_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's transitive dependents, which dropping or reloading it would affect."""
    return dependencies.transitive_dependents(reference_edges(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    objects_df = read_input(spark, data_dir, "catalog_objects")
    return objects_df, read_input(spark, data_dir, "catalog_constraints")

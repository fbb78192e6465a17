"""The eight reporting views, none of which is materialized.

Each is defined once as a SQL template with table placeholders, which is used to build a DataFrame,
a temporary view or a persistent catalog view. The tables have no foreign key constraints, so
dimensions are outer-joined to preserve every fact row. Spark broadcasts small dimensions; for
larger ones, adaptive query execution handles skewed author or channel keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatmart import files, schemas
from chatmart.functions.epochs import epoch_keys_sql
from chatmart.schemas import UNKNOWN, WAREHOUSE_TABLES
from chatmart.sources.dataset import Dataset
from chatmart.warehouse.dimensions import full_calendar, time_dimension
from chatmart.warehouse.store import PUBLISHED_MARKER, VIEWS_ROOT, Warehouse


def _epoch_keys_template(epoch_col: str, timestamp_col: str) -> str:
    return (
        ", ".join(epoch_keys_sql(epoch_col, timestamp_col))
        .replace("{", "{{")
        .replace("}", "}}")
    )


VIEW_DEFINITIONS = {
    "fact_message": f"""
        SELECT message_id,
               coalesce(author.member_id, '{UNKNOWN}') AS member_id,
               coalesce(channel.channel_id, '{UNKNOWN}') AS channel_id,
               text AS message_text, {_epoch_keys_template("epoch_ts", "event_ts")}
        FROM {{messages}} message
        LEFT JOIN {{members}} author ON author.member_id = message.member_id
        LEFT JOIN {{channels}} channel ON channel.channel_id = message.channel_id""",
    "dim_reaction_given": """
        SELECT message_id, name AS user_name, real_name AS user_full_name, reaction_name
        FROM {reactions} LEFT JOIN {members} USING (member_id)""",
    "dim_reaction_received": """
        SELECT message_id, name AS user_name, real_name AS user_full_name
        FROM (SELECT DISTINCT message_id FROM {reactions})
        JOIN {messages} USING (message_id)
        LEFT JOIN {members} USING (member_id)""",
    "dim_member": """
        SELECT member_id, name AS user_name, real_name AS user_full_name, email,
               is_admin, is_bot, is_deleted, is_owner, time_zone, is_primary_owner
        FROM {members}""",
    "dim_channel": f"""
        SELECT channel_id, name AS channel_name, is_archived, is_deleted, is_general,
               purpose, topic, topic_creator_member_id, purpose_creator_member_id,
               {_epoch_keys_template("created_epoch", "created_ts")}
        FROM {{channels}}""",
    "fact_channel_member": """
        SELECT person.name AS user_name, real_name AS user_full_name, channel.name AS channel_name
        FROM {channel_members}
        LEFT JOIN {members} person USING (member_id)
        LEFT JOIN {channels} channel USING (channel_id)""",
    "dim_date": f"SELECT {', '.join(schemas.DATES.columns)} FROM {{dates}}",
    "dim_time": f"SELECT {', '.join(schemas.TIMES.columns)} FROM {{times}}",
}


def view(name: str, **tables: DataFrame) -> DataFrame:
    """Build the named view from DataFrames passed as keyword arguments, keyed by source table name."""
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(VIEW_DEFINITIONS[name], **tables)


def register_views(dataset: Dataset) -> None:
    """Register the reporting views and their source tables (`stage_members`, etc.) as temporary views.

    The date and time dimensions are generated if they are not stored. The views reflect any later
    writes by this session to a warehouse at the same root.
    """
    dataset.spark.conf.set(VIEWS_ROOT, files.qualify_path(dataset.spark, dataset.root))
    dimension_builders = {schemas.DATES: full_calendar, schemas.TIMES: time_dimension}
    for spec in WAREHOUSE_TABLES:
        if dataset.has(spec):
            df = dataset.read(spec)
        elif spec in dimension_builders:
            df = dimension_builders[spec](dataset.spark)
        else:
            dataset.spark.catalog.dropTempView(spec.sql_name)
            continue
        df.createOrReplaceTempView(spec.sql_name)
    table_names = {spec.name: spec.sql_name for spec in WAREHOUSE_TABLES}
    for name, definition in VIEW_DEFINITIONS.items():
        dataset.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition.format(**table_names)}"
        )


def publish_to_catalog(warehouse: Warehouse, database: str) -> None:
    """Publish the tables and views to a catalog database so BI tools can query them from other sessions.

    The tables are external: the catalog never owns or deletes their files. The warehouse records the
    database so that later writes register their new partitions in the catalog.
    """
    warehouse.require_initialised()
    sql = warehouse.spark.sql
    location = files.qualify_path(
        warehouse.spark, files.join(warehouse.root, "_catalog")
    )
    sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{location}}",
        location=location,
    )
    table_names = {
        spec.name: f"`{database}`.{spec.sql_name}" for spec in WAREHOUSE_TABLES
    }
    files.make_folder(
        warehouse.spark, files.join(warehouse.root, PUBLISHED_MARKER, database)
    )
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec).publish_as(table_names[spec.name])
    for name, definition in VIEW_DEFINITIONS.items():
        sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {definition.format(**table_names)}"
        )

"""Discover user tables and views in a source database's catalog."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.source import Source, filter_user_objects

log = logging.getLogger(__name__)


def count_objects(objects_df: DataFrame) -> DataFrame:
    """Count the objects returned by ``filter_user_objects`` per schema and type."""
    return objects_df.groupBy("schema_name", "table_type").agg(
        F.count("*").alias("n_objects")
    )


def list_user_objects(source: Source) -> DataFrame:
    """List each user table and view, with the object count for its schema and type.

    Logs the connection's server, schema and user. Raises ``LookupError`` if no user objects are accessible.
    """
    server, schema, user = source.session_context().first()
    log.info("Connected to server %s, schema %s, as user %s", server, schema, user)
    objects_df = filter_user_objects(source.catalog())
    if objects_df.isEmpty():
        raise LookupError(
            f"No user table or view on {server} is accessible to {user}; check the account's grants."
        )
    return (
        objects_df.join(count_objects(objects_df), ["schema_name", "table_type"])
        .select(*objects_df.columns, "n_objects")
        .orderBy("schema_name", "table_name")
    )

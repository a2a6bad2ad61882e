"""Load writer schemas from a registry table that may grow while a job is running."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

# A table of writer schemas, a function that reloads it, or a mapping of schema ID to schema JSON.
Registry = DataFrame | Callable[[], DataFrame] | Mapping[int, str]

# A registry should be small: one row per schema version, not per record.
_MAX_SCHEMAS = 100_000


def load_registered_schemas(registry: Registry) -> dict[int, str]:
    """Return the JSON of every currently registered schema, keyed by schema ID."""
    if isinstance(registry, Mapping):
        return dict(registry)
    registry_df = (
        _refresh_file_listing(registry)
        if isinstance(registry, DataFrame)
        else registry()
    )
    schemas = registry_df.select("schema_id", "schema_json").take(_MAX_SCHEMAS + 1)
    if len(schemas) > _MAX_SCHEMAS:
        raise ValueError(
            f"Give the schemas of one topic, not more than {_MAX_SCHEMAS}."
        )
    return dict(schemas)


def _refresh_file_listing(df: DataFrame) -> DataFrame:
    """Refresh the DataFrame's file listing, which Spark caches, through a temporary view."""
    view_name = f"registry_{uuid.uuid4().hex}"
    catalog = df.sparkSession.catalog
    df.createTempView(view_name)
    catalog.refreshTable(view_name)
    catalog.dropTempView(view_name)
    return df

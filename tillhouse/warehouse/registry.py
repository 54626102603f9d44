"""Registry of supported data sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_df
from tillhouse.operators.numbering import get_max_key
from tillhouse.schema import DATA_SOURCES

# Source types and their stored descriptions, ordered by source ID.
SOURCES = (
    ("CSV", "Datos importados desde archivos CSV"),
    ("API", "Datos importados desde API externa"),
    ("SQL", "Datos importados desde otra base de datos"),
)

# The ID assigned to each source type after a reload.
SOURCE_IDS = {
    source_type: source_id for source_id, (source_type, _) in enumerate(SOURCES, 1)
}


def build_source_rows(existing: DataFrame) -> DataFrame:
    """Build the registry rows that a load appends, with IDs after the highest existing ID."""
    rows = [(source_id, *source) for source_id, source in enumerate(SOURCES, 1)]
    sources = create_local_df(existing.sparkSession, rows, DATA_SOURCES.ddl)
    return sources.withColumn(
        "source_id", F.col("source_id") + get_max_key(existing, "source_id")
    )

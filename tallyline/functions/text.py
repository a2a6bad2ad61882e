"""Text normalisation helpers."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def folded(text: Column) -> Column:
    """Normalise non-null text to Unicode NFC, lowercase it, and collapse and trim spaces."""

    # Spark has no built-in Unicode normalisation.
    @F.arrow_udf(StringType())
    def normalise_and_lowercase(texts: pa.Array) -> pa.Array:
        normalised = [
            unicodedata.normalize("NFC", value).lower() for value in texts.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    return F.trim(F.regexp_replace(normalise_and_lowercase(text), " +", " "))

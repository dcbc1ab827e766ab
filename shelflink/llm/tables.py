"""Schemas and a reader for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, selecting only the columns in its schema and casting them to the declared types."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        *(
            df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )

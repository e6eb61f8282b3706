"""Helpers for joining a narrow table of results back to the source documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents are keyed by hashes of their ID and text, so null and duplicate IDs need no special handling.
DOC_KEY_COLUMNS = ["id_hash", "text_hash"]


def key() -> list[Column]:
    """Return the expressions that compute a document's join key, `DOC_KEY_COLUMNS`."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and a `doc` struct of the original columns, so added columns cannot collide with them."""
    return docs.select(*key(), F.struct("*").alias("doc"))


def unpack_documents(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `doc` struct and add `results`, replacing any original column whose lowercased name matches."""
    columns = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in packed_df.schema["doc"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in (results or {}).items()}
    return packed_df.select(*columns.values())

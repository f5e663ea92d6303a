"""Column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the columns. A 64-bit hash would collide on a large corpus."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def _alias_columns(columns: dict[str, Column | str]) -> list[Column]:
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def pack_columns(rows: DataFrame, /, **working_cols: Column | str) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions, and add the working columns."""
    return rows.select(F.struct("*").alias(ROW_COLUMN), *_alias_columns(working_cols))


def unpack_columns(rows: DataFrame, /, **result_cols: Column | str) -> DataFrame:
    """Restore the packed columns and add the result columns, replacing any with the same name."""
    original_cols = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in rows.schema[ROW_COLUMN].dataType.names
    }
    # Compute the results in a separate select first, or their names could resolve to the unpacked columns.
    computed_df = rows.select(ROW_COLUMN, *_alias_columns(result_cols))
    return computed_df.select(
        *(original_cols | {name: F.col(name) for name in result_cols}).values()
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    packed_df = pack_columns(rows, computed=struct_col)
    field_names = packed_df.schema["computed"].dataType.names
    return unpack_columns(
        packed_df, **{name: F.col("computed")[name] for name in field_names}
    )

"""Loading lookup and telemetry rows into the canonical schemas.

Customer lookup tables (employee hierarchy, service-account owners) arrive
with their own column names; a mapping renames them to the canonical names.
Batches loaded into a fixed table are conformed to its schema: unknown columns
dropped, missing ones NULL, repeated fields never NULL, types cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical lookup columns and the ones a source must provide.
EMPLOYEE_COLUMNS = ["user_email", "user_name", "department", "manager_email", "director_email", "director_name",
                    "cost_center"]
EMPLOYEE_REQUIRED = ["user_email"]
SERVICE_ACCOUNT_COLUMNS = ["service_account_email", "owner_email", "owner_team", "director_email", "director_name",
                           "application"]
SERVICE_ACCOUNT_REQUIRED = ["service_account_email", "owner_email"]


def mapped_source(df: DataFrame, mapping: dict[str, str], canonical: list[str], required: list[str]) -> DataFrame:
    """Canonical columns from a customer table: ``mapping`` maps canonical name
    to source column (same name when absent); canonical columns with no source
    column are NULL; a required column that cannot be found is an error."""
    cols = {c.lower(): c for c in df.columns}
    out = []
    for name in canonical:
        src = mapping.get(name, name)
        found = cols.get(src.lower())
        if found is None:
            if name in required:
                raise ValueError(f"required column {name!r} (source {src!r}) is missing")
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append(F.col(found).cast("string").alias(name))
    return df.select(*out)


def _conform_field(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        arr = F.transform(c, lambda x: _conform_field(x, elem)) if isinstance(elem, T.StructType) else c.cast(dtype)
        return F.coalesce(arr, F.array().cast(dtype))
    if isinstance(dtype, T.StructType):
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*[
            _conform_field(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    return c.cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` in exactly ``schema``: unknown columns dropped, missing
    columns NULL, NULL arrays as empty arrays (also inside structs), values cast."""
    present = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            base = F.lit(None).cast(f.dataType)
            out.append((F.array().cast(f.dataType) if isinstance(f.dataType, T.ArrayType) else base).alias(f.name))
        else:
            out.append(_conform_field(F.col(src), f.dataType).alias(f.name))
    return df.select(*out)

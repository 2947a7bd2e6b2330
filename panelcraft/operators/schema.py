"""Declared output schemas and conformance to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _D, _B = StringType(), IntegerType(), DoubleType(), BooleanType()

_ENRICHED = (
    ("country_code", _S),
    ("country_name", _S),
    ("series_code", _S),
    ("series_name", _S),
    ("year", _I),
    ("value", _D),
    ("capital_city", _S),
    ("region", _S),
    ("income_group", _S),
    ("lending_category", _S),
    ("topic", _S),
    ("definition", _S),
)

# The published tables; a sink refuses any name not listed here.
DECLARED_SCHEMAS: dict[str, StructType] = {
    "map_data": _schema(("country_name", _S), ("series_name", _S), ("value", _D), ("value_percentile", _D)),
    "country_year": _schema(*_ENRICHED, ("value_percentile", _D)),
    "agg_income_level": _schema(*_ENRICHED),
    "agg_region": _schema(*_ENRICHED),
    "cell_values": _schema(
        ("country_code", _S), ("series_code", _S), ("year", _I), ("value", _D), ("source_file", _S)
    ),
    "cell_states": _schema(
        ("country_code", _S),
        ("series_code", _S),
        ("year", _I),
        ("value", _D),
        ("rev_id", LongType()),
        ("released_at", TimestampType()),
    ),
    "release_cells": _schema(
        ("source_file", _S),
        ("country_code", _S),
        ("country_name", _S),
        ("series_code", _S),
        ("series_name", _S),
        ("year", _I),
        ("value", _D),
    ),
    "bad_cells": _schema(
        ("source_file", _S), ("country_code", _S), ("series_code", _S), ("year", _I), ("cell_text", _S)
    ),
    "country_documents": _schema(
        ("country_name", _S),
        ("score", _D),
        ("rank", _I),
        (
            "indicators",
            ArrayType(
                _schema(
                    ("series_name", _S),
                    ("value", _D),
                    ("value_percentile", _D),
                    ("first_year", _I),
                    ("last_year", _I),
                    ("n_values", LongType()),
                )
            ),
        ),
    ),
}

PANEL_NUMERIC_SCHEMA = _schema(*_ENRICHED, ("is_aggregate", _B))


def declared_schema(name: str) -> StructType:
    """The declared schema of a published table; ``KeyError`` for other names."""
    try:
        return DECLARED_SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for dataset {name!r}") from None


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Force ``df`` into ``schema``: add missing columns as NULL, cast to the
    declared types, reorder, and drop extra columns.

    Text is converted with ``try_cast`` so junk becomes NULL instead of failing
    the job.  Conforming a conformed frame changes nothing.
    """
    present = dict(df.dtypes)
    out = []
    for field in schema.fields:
        target = field.dataType
        if field.name not in present:
            out.append(F.lit(None).cast(target).alias(field.name))
            continue
        column = F.col(field.name)
        if present[field.name] == target.simpleString():
            out.append(column.alias(field.name))
        elif present[field.name] == "string" and target.typeName() == "double":
            # Adding zero turns a negative zero into a plain one.
            out.append((column.try_cast(target) + F.lit(0.0)).alias(field.name))
        elif present[field.name] == "string":
            out.append(column.try_cast(target).alias(field.name))
        else:
            out.append(column.cast(target).alias(field.name))
    return df.select(*out)

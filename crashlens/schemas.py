"""Declared column types of the six crash-report tables.

Raw extracts carry no declared schema, and type inference is both an extra
pass over the data and lossy (an all-digit ZIP column would become a number
and lose its leading zeros).  Every reader in this package therefore binds
columns by name and casts them to the types below.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

log = logging.getLogger(__name__)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


UNITS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("UNIT_DESC_ID", _S),
    ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S),
    ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_MOD_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("OWNR_ZIP", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
    ("CRASH_TS", _TS),
    ("EXTRACT_TS", _TS),
)

PRIMARY_PERSON = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AGE", _I),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_AIRBAG_ID", _S),
    ("PRSN_HELMET_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("PRSN_BAC_TEST_RSLT", _D),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_LIC_CLS_ID", _S),
    ("DRVR_ZIP", _S),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
    ("EXTRACT_TS", _TS),
)

CHARGES = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
    ("EXTRACT_TS", _TS),
)

DAMAGES = _struct(
    ("CRASH_ID", _L),
    ("DAMAGED_PROPERTY", _S),
)

ENDORSE = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_ENDORS_ID", _S),
)

RESTRICTS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_RESTRIC_ID", _S),
)

# Declared schema per table name.  ``restrict`` is accepted as another name
# for ``restricts``, the spelling older report configurations use.
TABLES: dict[str, T.StructType] = {
    "units": UNITS,
    "primary_person": PRIMARY_PERSON,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorse": ENDORSE,
    "restricts": RESTRICTS,
}
ALIASES = {"restrict": "restricts"}

# Columns the ten report analyses read, per table.  A source must carry
# them; any other declared column may be absent from older extracts and is
# then loaded as NULL (with a warning), so those extracts still run the
# report.
REQUIRED_COLUMNS: dict[str, frozenset[str]] = {
    "units": frozenset(
        {
            "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
            "VEH_LIC_STATE_ID", "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT", "FIN_RESP_TYPE_ID",
            "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
        }
    ),
    "primary_person": frozenset(
        {
            "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID",
            "PRSN_AIRBAG_ID", "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP",
        }
    ),
    "charges": frozenset({"CRASH_ID", "UNIT_NBR", "CHARGE"}),
    "damages": frozenset({"CRASH_ID"}),
    "endorse": frozenset({"CRASH_ID", "UNIT_NBR"}),
    "restricts": frozenset({"CRASH_ID", "UNIT_NBR"}),
}

# Tables no analysis reads.  They are accepted with whatever columns they
# carry, and typed only when they carry the declared ones.
LOOSE_TABLES = frozenset({"endorse", "restricts"})


def schema_of(name: str) -> T.StructType | None:
    """The declared schema of a table name, or None for an unknown table."""
    return TABLES.get(ALIASES.get(name, name))


def missing_columns(columns, schema: T.StructType, required) -> tuple[list[str], list[str]]:
    """Declared columns absent from ``columns``: (required ones, optional ones).

    Names compare case-insensitively, as Spark resolves them.
    """
    present = {c.upper() for c in columns}
    absent = [f.name for f in schema.fields if f.name.upper() not in present]
    required = {c.upper() for c in required}
    return [c for c in absent if c.upper() in required], [c for c in absent if c.upper() not in required]


def conform(df: DataFrame, schema: T.StructType, required=None) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Columns the schema does not name are dropped.  A missing column in
    ``required`` (all declared columns when None) raises; another missing
    declared column becomes a NULL of its type and a warning is logged.
    A frame that already has exactly the declared columns and types is
    returned as it is, and only columns of another type are cast.
    """
    current = df.schema
    if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    required = schema.fieldNames() if required is None else required
    lacking, optional = missing_columns(current.fieldNames(), schema, required)
    if lacking:
        raise ValueError(f"columns {lacking} are missing; found {current.fieldNames()}")
    if optional:
        log.warning("columns %s are absent and load as NULL", optional)
    present = {f.name.upper(): f for f in current.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.upper())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source.dataType == field.dataType and source.name == field.name:
            cols.append(F.col(f"`{source.name}`"))
        else:
            cols.append(F.col(f"`{source.name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)

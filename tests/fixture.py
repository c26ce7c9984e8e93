"""A small hand-checked fixture of crash tables with awkward rows.

Every record below is made up for the tests.  The rows carry a repeated
units row, NULL labels and counts, sentinel codes, a lower-case charge,
labels that only nearly match (POLICE MOTORCYCLE, POSITIVE) and a crash
with persons but no units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UNITS_COLS = (
    "CRASH_ID long, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, "
    "VEH_LIC_STATE_ID string, VEH_HNR_FL string, TOT_INJRY_CNT int, DEATH_CNT int, "
    "FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string"
)
UNITS_ROWS = [
    (1, 1, "CAR, 4-DOOR", "FORD", "RED", "TX", "N", 5, 1, "LIABILITY INSURANCE", "DAMAGED 5", "NA"),
    (1, 1, "CAR, 4-DOOR", "FORD", "RED", "TX", "N", 5, 1, "LIABILITY INSURANCE", "DAMAGED 5", "NA"),
    (1, 2, "CAR, 4-DOOR", "KIA", "BLUE", "TX", "Y", 4, 1, "NA", "DAMAGED 4", "NO DAMAGE"),
    (1, 3, "PICKUP", "RAM", "RED", "OK", "Y", 3, 1, "NA", "NA", "NA"),
    (2, 1, "MOTORCYCLE", "HONDA", "BLACK", "TX", "Y", 3, 0, "LIABILITY INSURANCE", "DAMAGED 7 HIGHEST", "NA"),
    (3, 1, "MOTORCYCLE", "BMW", None, "OK", "Y", 2, 0, "NO INSURANCE", "NA", "DAMAGED 6"),
    (4, 1, "POLICE MOTORCYCLE", "NA", "WHITE", "NM", "Y", None, 9, "LIABILITY INSURANCE", "DAMAGED 10", "DAMAGED 4"),
    (6, 1, "PICKUP", "AUDI", "RED", "OK", "N", 1, 0, None, "DAMAGED 6", None),
]

PERSONS_COLS = (
    "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string, "
    "PRSN_GNDR_ID string, PRSN_AIRBAG_ID string, PRSN_ETHNICITY_ID string, PRSN_ALC_RSLT_ID string, "
    "DRVR_LIC_CLS_ID string, DRVR_ZIP string"
)
PERSONS_ROWS = [
    (1, 1, 1, "DRIVER", "KILLED", "MALE", "NOT DEPLOYED", "E1", "Positive", "CLASS C", "07001"),
    (1, 2, 1, "DRIVER", "KILLED", "MALE", "NOT DEPLOYED", "E2", "Positive", "CLASS C", "07001"),
    (1, 3, 1, "DRIVER", "KILLED", "MALE", "DEPLOYED", "E1", "Positive", "UNLICENSED", "07001"),
    (2, 1, 1, "DRIVER", "NOT INJURED", None, "NA", "E1", "Positive", "CLASS M", "75001"),
    (3, 1, 1, "DRIVER", "NOT INJURED", "FEMALE", "NA", "E2", "Positive", "CLASS M", "75001"),
    (4, 1, 1, "PASSENGER", "KILLED", "MALE", "NOT DEPLOYED", "NA", "POSITIVE", None, "88001"),
    (5, 1, 1, "DRIVER", "NOT INJURED", "MALE", "NA", "E1", "Positive", "NA", None),
]

CHARGES_COLS = "CRASH_ID long, UNIT_NBR int, CHARGE string"
CHARGES_ROWS = [
    (1, 1, "FAIL TO CONTROL SPEED"),
    (1, 2, "SPEEDING"),
    (1, 3, "SPEEDING"),
    (2, 1, "UNSAFE SPEED"),
    (2, 1, "NO HELMET"),
    (3, 1, "SPEEDING"),
    (1, 2, "speeding"),
    (4, 1, "NO HELMET"),
]

DAMAGES_COLS = "CRASH_ID long"
DAMAGES_ROWS = [(2,)]


def fixture_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "units": spark.createDataFrame(UNITS_ROWS, UNITS_COLS),
        "primary_person": spark.createDataFrame(PERSONS_ROWS, PERSONS_COLS),
        "charges": spark.createDataFrame(CHARGES_ROWS, CHARGES_COLS),
        "damages": spark.createDataFrame(DAMAGES_ROWS, DAMAGES_COLS),
    }

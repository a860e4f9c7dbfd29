"""The data model: measures, source fields and the schemas of the input tables."""

from pyspark.sql.types import StringType, StructField, StructType, VariantType

READING_KEY = ("meter_id", "ts")
METER_DAY = ("meter_id", "day")

# Maps the 21 stored measures to their source fields. A measure with three fields is their mean.
MEASURE_SOURCES = {
    "voltage_ab": ("v_AD",),
    "voltage_bc": ("v_BD",),
    "voltage_ca": ("v_CD",),
    "voltage_ll_avg": ("v_AD", "v_BD", "v_CD"),
    "voltage_an": ("v_A",),
    "voltage_bn": ("v_B",),
    "voltage_cn": ("v_C",),
    "voltage_ln_avg": ("v_A", "v_B", "v_C"),
    "current_a": ("a_A",),
    "current_b": ("a_B",),
    "current_c": ("a_C",),
    "current_avg": ("a_A", "a_B", "a_C"),
    "power_a": ("aP_A",),
    "power_b": ("aP_B",),
    "power_c": ("aP_C",),
    "power_total": ("aP_T",),
    "power_factor": ("pF_A", "pF_B", "pF_C"),
    "energy_kwh": ("importkwh",),
    "energy_bt": ("impbt",),
    "energy_cd": ("impcd",),
    "energy_td": ("imptd",),
}
MEASURES = tuple(MEASURE_SOURCES)
MEASURE_FIELDS = tuple(
    dict.fromkeys(f for fields in MEASURE_SOURCES.values() for f in fields)
)

# Cumulative import registers: the total, then the normal, peak and off-peak bands.
REGISTERS = ("energy_kwh", "energy_bt", "energy_cd", "energy_td")

# The 51 documented fields of a source item, in the order the source sends them.
ITEM_FIELDS = tuple("""
    mA_DIEMDO serialid ngaygio gio
    importkwh impbt impcd imptd exportkwh expbt expcd exptd c1 c2
    a_A a_B a_C a_A_EX a_B_EX a_C_EX v_A v_B v_C v_AD v_BD v_CD
    a_A_1 a_B_1 a_C_1 a_T a_T_EX pF_A pF_B pF_C paD_A paD_B paD_C
    aP_A aP_B aP_C aP_T rP_A rP_B rP_C rP_T f_A f_B f_C tU_EX tI_EX phasE_ROTATION
    """.split())
TIME_FIELDS = ("ngaygio", "gio")
TEXT_FIELDS = ("mA_DIEMDO", *TIME_FIELDS)

# The source's JSON types are inconsistent within a field. Both types below accept any JSON value:
# a string stores its text, and a variant also preserves whether a number was quoted.
ITEM_SCHEMA = StructType(
    [
        StructField(f, StringType() if f in TEXT_FIELDS else VariantType())
        for f in ITEM_FIELDS
    ]
)

MEASURES_DDL = ", ".join(f"{name} DOUBLE" for name in MEASURES)
READING_DDL = f"meter_id STRING, ts TIMESTAMP_NTZ, {MEASURES_DDL}"
RESPONSE_DDL = (
    "payload_id BIGINT, customer_code STRING, meter_id STRING, fetched_at TIMESTAMP_NTZ, "
    "attempt INT, http_status INT, body STRING"
)

TABLE_SCHEMAS = {
    "meters": (
        "meter_id STRING, customer_code STRING, area_code STRING, multiplier INT, "
        "nominal_voltage INT, tariff_code STRING, sector STRING"
    ),
    "payloads": f"{RESPONSE_DDL}, fetch_date DATE",
    "readings_raw": f"id BIGINT, {READING_DDL}, created_at TIMESTAMP_NTZ",
    "readings_30min": f"{READING_DDL}, is_interpolated BOOLEAN, created_at TIMESTAMP_NTZ",
    "staged_readings": f"arrival_id BIGINT, {READING_DDL}",
    "legacy_readings": f"id BIGINT, {READING_DDL}, created_at TIMESTAMP_NTZ",
    "repair_requests": "meter_id STRING, fetch_date DATE",
    "rebuild_requests": (
        "request_id BIGINT, meter_id STRING, from_ts TIMESTAMP_NTZ, to_ts TIMESTAMP_NTZ"
    ),
    "confirmed_faults": "report_id BIGINT, meter_id STRING, day DATE, kind STRING",
    "tariffs": (
        "tariff_code STRING, valid_from DATE, price_bt DOUBLE, price_cd DOUBLE, price_td DOUBLE"
    ),
}

READING_COLUMNS = (*READING_KEY, *MEASURES)
RAW_COLUMNS = ("id", *READING_COLUMNS, "created_at")
SLOT_COLUMNS = (*READING_COLUMNS, "is_interpolated")

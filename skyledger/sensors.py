"""The field dictionary, which maps sensor keys to observation columns."""

from collections.abc import Mapping
from types import MappingProxyType

FieldDictionary = Mapping[str, str]

# Maps each sensor key, exactly as the loggers send it, to its observation column.
DEFAULT_DICTIONARY: FieldDictionary = MappingProxyType(
    {
        "BattV": "batt_v",
        "PTemp_C": "logger_temp",
        "SlrFD_W": "solar_flux_density_wm2",
        "Rain_mm": "precipitation",
        "Strikes": "strikes",
        "Dist_km": "dist",
        "WS_ms": "wind_speed",
        "WindDir": "wind_direction",
        "MaxWS_ms": "windspdmax",
        "AirT_C": "temperature",
        "VP_mbar": "vp",
        "BP_mbar": "atmospheric_pressure",
        "RH": "humidity",
        "RHT_C": "rhtemp",
        "TiltNS_deg": "tiltns",
        "TiltWE_deg": "tiltwe",
        "PrecDropCt": "precipdrop",
        "PrecTipCt": "preciptip",
        "PrecEC": "precipec",
        "SingOrientation": "tiltxy",
        "TMin": "airtempmin",
        "TMax": "airtempmax",
        "SlrTF_MJ": "cs320_total_energy_mj",
        "SlrW": "cs320_irradiance",
        "Raw_mV": "cs320_vout",
        "CS320_Temp": "cs320_temp",
        "CS320_Angle": "cs320_tilt",
        "SlrMJ": "cs320_energy_mj",
    }
)

READING_COLUMNS: tuple[str, ...] = tuple(DEFAULT_DICTIONARY.values())

# Sentinel value that a logger reports for a failed reading.
ERROR_SENTINEL = -7999.0


def keys_by_column(dictionary: FieldDictionary) -> dict[str, list[str]]:
    """Return the sensor keys that map to each reading column.

    The standard columns come first, even those without a key, so that any dictionary yields the
    standard schema. Additional columns defined only in ``dictionary`` follow.
    """
    keys: dict[str, list[str]] = {column: [] for column in READING_COLUMNS}
    for key, column in dictionary.items():
        keys.setdefault(column, []).append(key)
    return keys

"""The sensor catalogue, shift table and clock constants.

These are fixed facts of the device fleet: which topics exist, which payload
key carries each topic's measurement, and how the day is cut into shifts.
"""

from __future__ import annotations

# The five reading topics and the payload key that holds each one's value.
# ("pressure" carries the gas detector's 0/1 flag, not a pressure.)
MEASUREMENT_BY_TOPIC: dict[str, str] = {
    "temperature": "temperature_celsius",
    "humidity": "humidity_percent",
    "pressure": "gas_status",
    "light": "light_intensity",
    "sound": "sound_level",
}
READING_TOPICS: tuple[str, ...] = tuple(MEASUREMENT_BY_TOPIC)

# Topics the audit logger records (one log per topic).
AUDIT_TOPICS: tuple[str, ...] = ("temperature", "humidity", "pressure")

# Keys every reading payload carries besides its measurement.
COMMON_READING_KEYS: tuple[str, ...] = ("timestamp", "sensor_id", "location", "device_type")

# Wide tick column that feeds each topic.
TICK_COLUMN_BY_TOPIC: dict[str, str] = {
    "temperature": "temperature",
    "humidity": "humidity",
    "pressure": "gas_status",
    "light": "light",
    "sound": "sound",
}

# Shifts as half-open hour ranges [start, end) within one calendar day.
# "manana" is morning, "tarde" afternoon, "noche" night; night ends at
# midnight and never crosses into the next day.
SHIFT_HOURS: dict[str, tuple[int, int]] = {
    "manana": (0, 12),
    "tarde": (12, 18),
    "noche": (18, 24),
}
# Accepted alternative spellings of shift and sensor names.
SHIFT_ALIASES: dict[str, str] = {"mañana": "manana"}
TOPIC_ALIASES: dict[str, str] = {"gas": "pressure"}

# Devices stamp payloads with their wall clock, a fixed UTC-5 offset, and
# label it with a literal "Z".
DEVICE_UTC_OFFSET_HOURS = 5
DEFAULT_STATION_ZONE = "America/Lima"

AUDIT_DELIMITER = " | "


def canonical_topic(name: str) -> str:
    """Return the catalogue topic for a user-supplied sensor name, or raise."""
    if not isinstance(name, str) or not name.strip():
        raise ValueError("a sensor topic is required")
    key = name.strip().lower()
    key = TOPIC_ALIASES.get(key, key)
    if key not in MEASUREMENT_BY_TOPIC:
        raise ValueError(f"unknown sensor {name!r}; expected one of {sorted(MEASUREMENT_BY_TOPIC)}")
    return key


def canonical_shift(name: str) -> str:
    """Return the catalogue shift for a user-supplied shift name, or raise."""
    if not isinstance(name, str) or not name.strip():
        raise ValueError("a shift is required")
    key = name.strip().lower()
    key = SHIFT_ALIASES.get(key, key)
    if key not in SHIFT_HOURS:
        raise ValueError(f"unknown shift {name!r}; expected one of {sorted(SHIFT_HOURS)}")
    return key

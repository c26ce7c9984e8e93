"""Column expressions shared by the analyses."""

from crashlens.functions.labels import (
    INVALID_LICENCE_CLASSES,
    casualty_total,
    damage_level,
    has_valid_licence,
    is_female,
    is_high_damage,
    is_killed_driver,
    is_killed_male,
    mentions_speed,
)

__all__ = [
    "INVALID_LICENCE_CLASSES",
    "casualty_total",
    "damage_level",
    "has_valid_licence",
    "is_female",
    "is_high_damage",
    "is_killed_driver",
    "is_killed_male",
    "mentions_speed",
]

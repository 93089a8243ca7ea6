"""Parsers that convert stored API responses into typed rows, one module per feed."""

from gaugeworks.feeds import air, bills, electricity, industrial, solar, water

# Record layout of each response log, keyed by the log's name prefix.
LAYOUTS = {
    "air": air.LAYOUT,
    "water": water.LAYOUT,
    "electricity": electricity.LAYOUT,
    "bill": bills.LAYOUT,
    "solar": solar.LAYOUT,
    "industrial": industrial.DAILY.layout,
    "plant": industrial.PLANT_LAYOUT,
}

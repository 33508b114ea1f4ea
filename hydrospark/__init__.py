"""Spark-native analytics for groundwater monitoring networks.

Raw workbook exports from pumps, rain gauges, reservoir stage gauges and
observation wells become typed readings, merged current readings, monthly
and weekly series, seasonal statistics, correlation reports and chart data.
Every operator is a DataFrame transformation keyed by site and instrument,
so one plan serves one site or a whole network.
"""

__all__ = ["session"]

"""Text sinks: delimited lines and labelled report lines."""

from aerolog.sinks.text import (
    delimited_lines,
    order_for_output,
    write_delimited,
    write_lines,
)
from aerolog.sinks.reports import (
    monthly_report_lines,
    distance_mix_report_lines,
    lateness_report_lines,
    disruption_report_lines,
    airport_report_lines,
    write_report,
)

__all__ = [
    "delimited_lines", "order_for_output", "write_delimited", "write_lines",
    "monthly_report_lines", "distance_mix_report_lines", "lateness_report_lines",
    "disruption_report_lines", "airport_report_lines", "write_report",
]

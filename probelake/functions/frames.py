"""Window frames."""

from pyspark.sql import Window, WindowSpec


def up_to(window: WindowSpec) -> WindowSpec:
    """Set the frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)

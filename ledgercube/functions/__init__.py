"""Column-level helpers built only from Spark's own expressions."""

from ledgercube.functions.fields import render_line, split_fields
from ledgercube.functions.integers import integer_or_null, is_integer_text

__all__ = ["integer_or_null", "is_integer_text", "render_line", "split_fields"]

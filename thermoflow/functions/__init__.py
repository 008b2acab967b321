"""Column expressions shared by the operators (all JVM-side built-ins)."""

from thermoflow.functions.lines import LINE_REASONS, with_line_fields
from thermoflow.functions.numbers import NUMBER_PATTERN, java_trim, parse_number
from thermoflow.functions.text import decode_utf8, fixed2, summary_sentence

__all__ = ["NUMBER_PATTERN", "java_trim", "parse_number", "decode_utf8", "fixed2",
           "summary_sentence", "LINE_REASONS", "with_line_fields"]

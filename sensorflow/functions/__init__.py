"""Column expressions: line fields, the number grammar, stamps and value conversions."""

from sensorflow.functions.lines import (
    NUMBER_PATTERN, arrival_time, field_count, float32_value, has_value_field, is_number,
    line_field, line_tokens, reject_reason, sensor_name, value_text,
)
from sensorflow.functions.values import (
    decimal_as_double, decimal_value, epoch_ms, is_finite, shortest_text, wire_value_text,
)

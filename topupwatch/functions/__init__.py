"""Column expressions shared by every report: payload decoding, stamps, fees, rates."""

from topupwatch.functions.payload import LOG_FIELDS, decode_payload
from topupwatch.functions.stamps import (
    end_stamp_valid, key_day, key_hour, key_minute, key_minute_of_day,
    latency_digits, latency_ms, start_stamp_valid, start_time,
)
from topupwatch.functions.money import fee_amount, int32_or_null
from topupwatch.functions.outcomes import (
    failure_flag, is_success, service_is, service_is_ignoring_case, success_flag,
)
from topupwatch.functions.rates import format_rate

__all__ = [
    "LOG_FIELDS", "decode_payload", "start_stamp_valid", "end_stamp_valid", "key_day",
    "key_hour", "key_minute", "key_minute_of_day", "latency_digits", "latency_ms",
    "start_time", "fee_amount", "int32_or_null", "success_flag", "failure_flag", "is_success",
    "service_is", "service_is_ignoring_case", "format_rate",
]

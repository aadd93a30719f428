"""Reading and writing tables and message topics."""

from fleetpulse.sources.messages import (
    decode_messages,
    encode_messages,
    parse_body,
    rejection_reason,
    valid_readings,
)
from fleetpulse.sources.tables import read_dimension, read_table

__all__ = [
    "decode_messages",
    "encode_messages",
    "parse_body",
    "read_dimension",
    "read_table",
    "rejection_reason",
    "valid_readings",
]

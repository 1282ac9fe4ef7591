"""Reading, validating and landing the finance tables."""

from pundi.sources.ledger import Ledger
from pundi.sources.schemas import REQUIRED, SchemaError, validate

__all__ = ["Ledger", "REQUIRED", "SchemaError", "validate"]

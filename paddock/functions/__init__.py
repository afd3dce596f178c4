"""Column expressions shared by the plans: strict casts and schema rescue."""

from paddock.functions.casts import strict_date, strict_int
from paddock.functions.rescue import RACE_DOCUMENT_DDL, parse_with_rescue, race_document_schema

__all__ = ["strict_date", "strict_int", "RACE_DOCUMENT_DDL", "parse_with_rescue", "race_document_schema"]

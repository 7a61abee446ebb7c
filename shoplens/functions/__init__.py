"""Column functions shared by the operators."""

from shoplens.functions.columns import null_text_to_null

__all__ = ["null_text_to_null"]

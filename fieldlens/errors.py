"""Exceptions raised when a job's input or output fails validation."""


class FieldlensError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SchemaError(FieldlensError):
    """A source table is missing, lacks a declared column or has a column type mismatch."""


class ModelError(FieldlensError):
    """A metric model or request references something undefined or unreachable."""


class ReconciliationError(FieldlensError):
    """A job's outputs have missing or extra rows compared with its input."""


class PiiLeakError(FieldlensError):
    """PII was detected in a table that was about to be published."""


class StorageError(FieldlensError):
    """An output table or the shared scratch directory cannot be used."""

"""Custom exceptions raised by the library."""


class TermTallyError(Exception):
    """Base class for errors caused by the input or configuration rather than by a bug."""


class InvalidInputError(TermTallyError):
    """Raised for invalid data, such as a missing column, an empty training set or a malformed line in strict mode."""


class StorageError(TermTallyError):
    """Raised when a storage location has no data, or when writing to it would overwrite unrelated data."""

"""Exceptions raised when a job's input or output fails validation."""


class PlacematchError(Exception):
    """Base class for errors raised by this library."""


class EmptySourceError(PlacematchError):
    """A source has no places, so matching would silently return no results."""


class BadInputError(PlacematchError):
    """An input is unreadable or does not match the required schema."""


class IntegrityError(PlacematchError):
    """A result failed an integrity check and must not be published."""

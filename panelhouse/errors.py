"""Exceptions for jobs that fail because of invalid input rather than a cluster failure."""


class InputError(ValueError):
    """The input is invalid and cannot be processed."""


class MissingInputError(InputError):
    """A required list, file, column or class is missing."""


class UnresolvedCodesError(InputError):
    """A strict load found codes with no matching dimension row."""

"""Exceptions that abort a job. None of them leaves a table partially written."""


class LakeError(Exception):
    """Base class for errors raised by this library."""


class UnusableSetting(LakeError):
    """A table setting or job entry is incomplete, malformed or references a missing column."""


class IncompatibleSchema(LakeError):
    """A column type change would cause data loss."""


class CommitNotRetained(LakeError):
    """A read or rollback requested an unknown or expired commit."""


class OutOfOrderDelivery(LakeError):
    """A batch arrived out of order for a table that requires ordered delivery."""


class WriteConflict(LakeError):
    """Another writer modified the table, or its catalog name is already in use."""


class MetadataTooLarge(LakeError):
    """A job's metadata (partitions, tables or columns) exceeded its size limit."""

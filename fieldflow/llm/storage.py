"""Intermediate tables in the session's shared folder."""

from fieldflow.sources.scratch import stored

__all__ = ["stored"]

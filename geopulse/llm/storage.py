"""Intermediate tables in the session's shared folder."""

from geopulse.session import stored

__all__ = ["stored"]

"""Cut long plans by tables in the cluster's shared folder."""

from railpulse.storage import stored

__all__ = ["stored"]

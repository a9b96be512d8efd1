"""End-to-end jobs.

Every job takes a session and the folder holding the source tables, plus its
own parameters with defaults, and returns a DataFrame of its result.  Jobs
that write take a ``lake`` (a root folder or a :class:`~ledgerflow.sources.lake.Lake`);
without one they write to a new folder under the session's shared folder.
"""

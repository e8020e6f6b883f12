"""Every job and report as a function of a session and a warehouse folder.

A job run this way starts from the warehouse's tables, keeps its own in a new scratch folder, and
returns its main result. Many have a second, independent statement in `sql/`; see `definitions`.
"""

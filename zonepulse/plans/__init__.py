"""Named jobs over the stored demand tables.

Every job takes a session and the folder holding the tables and returns a
DataFrame. Jobs only declare the plan; nothing runs until the caller acts.
"""
